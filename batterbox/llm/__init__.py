"""Preparation of text, web pages and vectors for language-model training.

Each module holds one operator of DataFrames and, at its end, the query that applies it to a folder of tables.
"""
