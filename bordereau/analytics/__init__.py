"""Underwriting and claims reports computed from the fact table."""
