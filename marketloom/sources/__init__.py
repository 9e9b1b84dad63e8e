"""Readers for the input tables, and transformations that parse their raw records into typed rows."""
