"""Preparing training data for language models: cleaning, de-duplication, mixing, sharding and formats."""
