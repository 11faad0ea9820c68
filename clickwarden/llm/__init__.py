"""Preparation of text corpora for language-model training, as Spark jobs.

Every module holds one operator with its own general interface, and one job of
``(spark, folder)`` that applies the operator to the tables of a folder.
"""
