"""Preparation of training text: archives, fingerprints, deduplication, filtering, formatting and packing."""
