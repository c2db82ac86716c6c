"""Corpus preparation for language-model training: language identification, quality
scoring, personal data, deduplication, mixing, packing, sharding and vector search."""
