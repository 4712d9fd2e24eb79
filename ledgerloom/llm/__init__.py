"""Preparing text corpora for language-model training.

Each module holds one operator as a function on DataFrames, and a thin job of
the shape ``job(spark, data_dir)`` that applies it to the landed tables.
"""
