"""Demand models: training, tuning, packaging, scoring and explainability."""
