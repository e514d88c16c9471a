"""Operators that prepare text corpora for language-model training.

Each operator takes DataFrames and returns DataFrames; the ``*_report`` functions
apply one to a folder of tables and return one row per document, page or vector.
"""
