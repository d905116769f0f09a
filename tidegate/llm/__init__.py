"""Preparation of language-model training text: scoring, tokens, filters, duplicates, packing."""
