"""Corpus preparation for training language models: scoring, cleaning, deduplicating and mixing documents.

Every module is one operator on DataFrames of documents.  ``queries`` applies each
to whole tables of a warehouse root.
"""
