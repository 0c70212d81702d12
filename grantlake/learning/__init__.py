"""Models for missing value imputation, institution clustering and spend forecasting."""
