"""Preparation of text corpora for training language models.

Each module holds one operator over DataFrames of documents or web pages;
``queries`` applies them to the tables in a folder.
"""
