"""Preparation of text corpora for language-model training.

Each module holds one operator (DataFrame in, DataFrame out) and the query
that applies it to a folder of tables.
"""
