"""Runs, metrics, model versions and reports, stored and queried as ordinary tables."""
