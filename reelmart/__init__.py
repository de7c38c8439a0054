"""Spark jobs that turn raw film catalogue deliveries into a star-schema warehouse and report on it."""

__version__ = "0.1.0"
