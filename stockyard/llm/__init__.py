"""Operators that prepare text corpora for training language models.

Each module holds one operator on Spark DataFrames; ``queries`` applies them
to the tables of a corpus folder.
"""
