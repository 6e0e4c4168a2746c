"""Preparing text corpora for language-model training: deduplication, filtering, tokenising and packing."""
