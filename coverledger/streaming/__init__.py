"""Structured Streaming jobs over arriving payment and endorsement files."""
