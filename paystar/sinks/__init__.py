"""Sinks: CSV in the warehouse dialect and catalog-table loads."""
