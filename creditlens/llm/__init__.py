"""Preparation of text collections for language-model training: deduplication, filtering, scanning and packing."""
