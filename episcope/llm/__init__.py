"""Corpus preparation for language-model training: scoring, deduplication, search and packing.

Every operator takes and returns DataFrames and keeps its own defaults; ``queries`` binds each
one to the standard tables of a data folder.
"""
