"""Preparing text corpora for training language models: filters, deduplication, packing and counts."""
