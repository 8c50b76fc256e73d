"""Modelling: design matrices, candidate regressors on MLlib, holdout
scoring, model export and recursive multi-day forecasting."""
