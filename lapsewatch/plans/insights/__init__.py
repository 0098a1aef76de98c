"""Jobs that analyse how payments, usage and profiles relate to churn."""
