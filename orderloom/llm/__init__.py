"""Preparation of text corpora for training language models: extraction, scoring, deduplication, tokens and shards."""
