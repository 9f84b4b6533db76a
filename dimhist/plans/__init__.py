"""Workflows that read stored tables, apply operators and commit the results."""
