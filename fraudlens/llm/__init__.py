"""Corpus preparation for language-model training: scoring, filtering, deduplication and mixing of documents.

Every operator takes and returns DataFrames; ``jobs`` holds the ready-made
jobs over a folder of tables.
"""
