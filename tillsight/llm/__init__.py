"""Operators for preparing text corpora: scoring, deduplication, tokenising, packing, sharding and search."""
