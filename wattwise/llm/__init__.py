"""Preparing text corpora for language-model training: duplicates, filters, scores and packing."""
