"""Preparation of language-model training text: filtering, deduplication, mixing, packing and encoding."""
