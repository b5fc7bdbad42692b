"""Readers of raw inputs: API responses, bronze sale documents, HTTP endpoints and SQL databases."""
