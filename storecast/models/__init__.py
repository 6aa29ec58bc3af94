"""Forecasting models, feature encoding, model evaluation and persistence."""
