"""Spark ML models of revenue, success and budget."""
