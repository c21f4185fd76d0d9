"""Preparing text corpora and embeddings for training language models.

Every module holds one operation on DataFrames; ``queries`` applies each of
them to the stored tables.  Nothing else in the package imports this folder.
"""
