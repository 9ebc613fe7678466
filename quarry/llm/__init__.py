"""Preparation of text corpora for training language models.

One module per operator; ``jobs`` applies each operator to the stored tables.
Nothing outside this package depends on it.
"""
