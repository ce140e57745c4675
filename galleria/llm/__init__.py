"""Preparation of text corpora for training language models.

Each module holds one operation on a table of documents or web pages, as
functions from DataFrame to DataFrame with the column names as parameters.
``queries`` applies them to the tables of a folder.
"""
