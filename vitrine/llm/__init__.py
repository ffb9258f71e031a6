"""Operators for preparing text corpora: scoring, filtering, deduplication, tokens."""
