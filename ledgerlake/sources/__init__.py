"""Readers for stored tables, landed files and nested documents."""
