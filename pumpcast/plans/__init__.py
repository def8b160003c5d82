"""Forecasting logic, implemented as DataFrame transformations."""
