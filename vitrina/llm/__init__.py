"""Preparation of text and embeddings for training language models.

Each module holds one operation on DataFrames; ``queries`` applies them to a
folder of tables.  Nothing else in the library depends on this package.
"""
