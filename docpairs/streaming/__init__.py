"""Structured Streaming jobs over the document feed and the run log."""
