"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function from DataFrames to a DataFrame;
``queries`` applies them with production parameters to a folder of tables.
"""
