"""The reports, grouped by the job that produces them.

Each report takes DataFrames and returns a lazy DataFrame.  ``jobs`` wraps
them as functions of (spark, data_dir) that read the tables first.
"""
