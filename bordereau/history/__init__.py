"""Submission history: delivery versioning and claim development across submissions."""
