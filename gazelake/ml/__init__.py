"""Model estimators, cross-validation and model selection on Spark."""
