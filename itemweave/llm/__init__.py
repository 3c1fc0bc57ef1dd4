"""Operators for preparing language-model training data with Spark.

Each module holds one operator: a general function on DataFrames, and the job
that applies it with production settings to the tables of a data folder.
"""
