"""Item-to-item collaborative filtering on Spark DataFrames.

Cleans rating tables, finds similar movies by exact cosine or random-projection
LSH, predicts held-out ratings from each movie's nearest neighbours, and
evaluates and tunes those predictions with holdout tests, cross-validation and
a resumable parameter search.
"""
