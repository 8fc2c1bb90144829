"""Operators that prepare text, web captures and vectors for training language models."""
