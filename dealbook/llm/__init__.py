"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over DataFrames of texts and the job that runs
it over a table folder. Nothing else in dealbook imports this package.
"""
