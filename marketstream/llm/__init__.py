"""Preparation of text corpora for training language models.

Each module is one operator: it takes DataFrames and returns a DataFrame.
``queries`` applies them to a folder of tables.
"""
