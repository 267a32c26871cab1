"""Cleaning, reporting and forecasting for clinic appointment and billing data, on Spark."""

__version__ = "0.1.0"
