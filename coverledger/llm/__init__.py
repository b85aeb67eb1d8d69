"""Operators that prepare text corpora for language-model training: deduplication, quality
scoring, personal data and secret scans, mixing, packing and token storage."""
