"""Preparing text corpora for language-model training.

Each module holds one operator over tables of documents or conversations and
the query that applies it to a folder of tables.  Operators take the names of
the columns they read, ignore all others, and treat a NULL text as empty
unless their docstring says otherwise.
"""
