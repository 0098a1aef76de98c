"""MLlib churn models and rule-based baselines."""
