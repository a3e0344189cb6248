"""Operators that prepare text, web pages and embeddings as training data.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to the tables of a data folder. Nothing outside this
subpackage imports it.
"""
