"""Generic DataFrame operators for keyed daily time series, with no fuel-specific logic."""
