"""Predefined queries. Each takes a session and a data directory, and returns a DataFrame with amounts as doubles.

The directory holds a delivery as Parquet tables (see ``sources.delivery``) and a warehouse extract (see
``sources.warehouse``). It is treated as read-only. Queries that write use a scratch directory, so they act as a
dry run of the corresponding job.
"""
