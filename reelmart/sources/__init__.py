"""Readers for deliveries, lookup tables and the warehouse, each with an explicit schema."""
