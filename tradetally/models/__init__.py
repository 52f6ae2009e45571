"""Forecasting, prediction and scoring models built on the loaded events and rates."""
