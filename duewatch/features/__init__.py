"""Baselines, imputation, data splits, encoding and diagnostics for the model's sixteen features."""
