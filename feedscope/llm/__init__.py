"""Operators that prepare text corpora, chat logs and embeddings for language-model training.

Each module holds one operator over DataFrames; ``queries`` applies them to the corpus tables
of a data folder. Nothing outside this subpackage imports it.
"""
