"""Operators that prepare document tables as training data for language models."""
