"""Operators for preparing large text corpora: deduplication, filtering, counting and packing."""
