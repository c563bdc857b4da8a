"""Data quality checks, profiles and audits. Each returns its results as a DataFrame."""
