"""Corpus preparation for language-model training data: deduplication,
filtering, source mixing, scoring and tokenisation of a documents table."""
