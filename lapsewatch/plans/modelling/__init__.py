"""Jobs that prepare, fit, apply and evaluate churn models."""
