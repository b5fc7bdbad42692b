"""Structured Streaming jobs that keep bronze and silver current as data arrives."""
