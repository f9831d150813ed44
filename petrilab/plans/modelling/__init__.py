"""Regression, classification and vector search on numeric tables."""
