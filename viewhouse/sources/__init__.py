"""Readers and writers: source tables, the warehouse store, lake, HTTP, JDBC."""
