"""Operators for preparing text corpora: scans, labels, tokens, mixing, similarity joins and vector search."""
