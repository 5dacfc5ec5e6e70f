"""Preparing text for training language models: cleaning, matching, encoding and packing documents."""
