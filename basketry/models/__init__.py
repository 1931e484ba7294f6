"""Learned models over the marts: clustering, churn, lifetime value and revenue forecasting."""
