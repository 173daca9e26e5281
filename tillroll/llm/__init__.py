"""Preparing text corpora for language-model training, on Spark DataFrames.

Every operator takes a DataFrame of documents (an identifier and a text column)
and returns a DataFrame; the functions named ``*_report`` apply one to the whole
``documents`` table of a folder and return one row per document or piece.
"""
