"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents (or of web pages);
``queries`` applies them to the tables of a dataset folder.
"""
