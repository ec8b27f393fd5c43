"""Operators that prepare a text corpus for training language models: filters, deduplication, mixing and packing."""
