"""Preparation of language-model training text: filters, deduplication, mixing and packing.

Every operator takes and returns DataFrames. ``basketry.llm.queries`` applies each one to the
tables of a folder; nothing outside this package imports it.
"""
