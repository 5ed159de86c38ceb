"""Preparing text corpora for training language models: filters, duplicates, secrets, tokens."""
