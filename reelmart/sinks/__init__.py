"""Sinks that export to CSV files and relational databases for downstream consumers."""
