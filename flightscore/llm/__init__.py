"""Preparation of training text: filtering, deduplication, tokenising, packing, archives."""
