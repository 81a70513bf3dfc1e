"""Operators that prepare web text and embeddings for training language models."""
