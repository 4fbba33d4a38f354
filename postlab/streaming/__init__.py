"""Structured Streaming jobs over the incoming feed and landed files."""
