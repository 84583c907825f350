"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents or pages, and the
report that applies it to a folder of tables.  Nothing else in the library
imports this package.
"""
