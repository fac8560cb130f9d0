"""Preparing text corpora for language-model training.

Every operator takes DataFrames and column names and returns DataFrames; the
``jobs`` module applies them to a folder's tables.
"""
