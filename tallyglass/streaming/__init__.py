"""Structured Streaming jobs. Each keeps tables in a ``Store`` up to date and resumes on restart."""
