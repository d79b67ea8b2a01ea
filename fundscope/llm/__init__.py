"""Preparing text corpora for language-model training with Spark.

Each module holds one operator on DataFrames and, at its end, the jobs that apply it
to a folder of tables.
"""
