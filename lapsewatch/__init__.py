"""Subscription churn analytics on Spark: point-in-time features, cohort models and reports."""

__version__ = "0.1.0"
