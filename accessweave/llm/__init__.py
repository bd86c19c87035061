"""Corpus preparation for language-model training: fingerprints, deduplication, classifiers, tokenization and sharding."""
