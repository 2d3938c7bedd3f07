"""Operators that prepare text and embeddings for training language models.

Each operator is a DataFrame transformation; ``jobs`` applies them to the tables in a data directory.
"""
