"""Shared Spark runtime utilities: session setup, shared storage and table size tracking."""
