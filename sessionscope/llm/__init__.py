"""Preparation of text corpora for training language models, as Spark jobs.

Every operator takes DataFrames and parameters and returns a DataFrame; ``jobs`` applies
them to the tables of a folder. Nothing else in the library imports this subpackage.
"""
