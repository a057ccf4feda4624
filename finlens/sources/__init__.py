"""Readers: warehouse tables, JDBC tables and landed files."""
