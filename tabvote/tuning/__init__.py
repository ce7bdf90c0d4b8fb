"""Hyperparameter tuning: search spaces, random and Bayesian sampling, and trial execution, storage and selection."""
