"""Prepare text for language-model training: filtering, deduplication, formatting, packing and sharding.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column; additional columns are allowed.
"""
