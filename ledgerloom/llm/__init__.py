"""Preparing text corpora for language-model training: cleaning, deduplication, safety, tokens and packing."""
