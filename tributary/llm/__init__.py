"""Preparation of text corpora for training language models.

Each module holds one operator on Spark DataFrames and the query that applies
it to the tables ``documents``, ``pages`` and ``benchmark`` of a data folder.
Nothing else in the library imports this package.
"""
