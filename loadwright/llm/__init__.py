"""Corpus preparation for language model training: filtering, deduplication, mixing, tokenization and packing.

The operators take documents with an integer ``doc_id`` column and a ``text`` column. ``jobs`` applies each operator to
the platform's tables. Nothing else in the library depends on this subpackage.
"""
