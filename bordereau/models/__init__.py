"""Pricing and claims models fitted to the fact table."""
