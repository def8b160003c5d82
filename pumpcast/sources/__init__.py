"""Readers for landing zone tables and raw downloads, and storage for job output tables."""
