"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames; ``jobs`` packages them as
functions of ``(spark, folder)`` over the tables of a corpus folder.
"""
