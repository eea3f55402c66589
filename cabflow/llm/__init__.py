"""Corpus operators for language-model training data: clean, deduplicate, score, encode and pack texts."""
