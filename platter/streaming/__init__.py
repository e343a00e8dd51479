"""Structured Streaming jobs over re-fetched observations and landing export files."""
