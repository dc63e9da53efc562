"""Preparation of language-model training text: filters, deduplication, mixing and packing."""
