"""Operators for preparing text corpora as training data.

Each module holds one operator: a general function over a documents table, and
a job that runs it over the tables of an input folder.
"""
