"""Models for imputation, forecasting and explanatory analysis of device reports."""
