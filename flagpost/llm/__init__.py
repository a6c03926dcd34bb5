"""Corpus preparation for language-model training: filtering, deduplication, mixing, tokenization, sharding and search.

Nothing else in the library imports this package.
"""
