"""Operators that prepare text, vectors and web addresses for training language models."""
