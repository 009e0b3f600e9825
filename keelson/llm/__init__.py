"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text`` and further
columns) and the query that applies it to a folder of tables.  Nothing else in the library
imports this package.
"""
