"""Operators Spark lacks as one call: occurrence numbering of repeated keys, NULL-safe reference checks."""
