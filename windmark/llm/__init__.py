"""Preparation of text corpora for language-model training, as Spark jobs.

Every module holds one operator (functions that take and return DataFrames) and
the job that applies it to a folder of tables.  Nothing outside this subpackage
imports it.
"""
