"""Preparing text for language-model training: dedup, filtering, mixing, tokenising, sharding."""
