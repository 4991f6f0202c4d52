"""Preparation of text corpora for training language models.

Each module holds one operation: a general function of DataFrames, and a query
function of ``(spark, data_dir)`` that applies it to a whole table.
"""
