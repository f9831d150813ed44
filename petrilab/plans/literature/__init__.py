"""Ingestion, text statistics and machine learning jobs for the article corpus."""
