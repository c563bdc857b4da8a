"""Tests for the bordereau library."""
