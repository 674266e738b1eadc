"""Readers and parsers of the input tables and landed files."""
