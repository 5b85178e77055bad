"""Preparing text for training language models: cleaning, deduplication, tokens, archives."""
