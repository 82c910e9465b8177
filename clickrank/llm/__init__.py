"""Preparing text corpora for language-model training: filtering, deduplication, packing, archives.

Every operator takes DataFrames and returns a DataFrame; ``jobs`` applies each of them to the
tables of a folder. Nothing outside this package imports it.
"""
