"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame of documents with the columns ``doc_id`` and
``text`` (others are ignored unless an operator says otherwise) and returns a
DataFrame. ``queries`` applies each one to the tables of a data folder.
"""
