"""Corpus jobs for language-model training data: classification, deduplication, mixing, encoding.

Every operator takes DataFrames and returns DataFrames; :mod:`tremor.llm.queries`
applies each to the tables of one folder. Nothing outside this package imports it.
"""
