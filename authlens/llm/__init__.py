"""Preparation of text corpora for language-model training: filters, de-duplication, encoding.

Each module holds one operator on DataFrames.  ``queries`` applies them to the
stored tables of a data folder.
"""
