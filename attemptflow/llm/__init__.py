"""Preparing text corpora for language-model training.

Every module is one operator: a function from DataFrames to a DataFrame, with
its parameters documented. ``corpus_jobs`` applies the operators to a folder of
tables.
"""
