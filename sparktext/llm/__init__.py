"""Preparation of language-model training data: filters, deduplication, mixing, archives and sharding."""
