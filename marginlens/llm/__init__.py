"""Preparation of training text: filters, deduplication, mixing, packing and search."""
