"""Corpus preparation for language model training.

The operators filter, deduplicate, scan, pack and shard a DataFrame of documents with an integer
``doc_id`` and a ``text`` column. ``queries`` applies each of them to a catalog's ``documents``
dataset. Nothing else in the library depends on this package.
"""
