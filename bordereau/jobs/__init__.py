"""Idempotent batch jobs that publish tables and are safe to rerun after an interruption."""
