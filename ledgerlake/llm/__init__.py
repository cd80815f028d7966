"""Preparation of text corpora for language-model training.

Every module holds one operator on a DataFrame of documents (``doc_id``,
``text``, ``source``, any further columns); ``queries`` applies them to stored
tables.  Operators that need more than SQL expressions run Arrow batches in
Python on the executors.
"""
