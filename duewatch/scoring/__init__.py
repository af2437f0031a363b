"""Validation, imputation, scoring and prediction explanations for partially specified orders."""
