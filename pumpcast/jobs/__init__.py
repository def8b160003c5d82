"""Idempotent batch jobs that run plans and write the results to a workspace."""
