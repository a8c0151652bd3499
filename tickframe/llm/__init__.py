"""Preparation of text corpora for language-model training: filters,
classifiers, near-duplicate search, tokenising and packing."""
