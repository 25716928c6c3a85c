"""Operators that clean, deduplicate and pack text for training language models."""
