"""Preparation of text, vector, page and conversation tables for language-model training.

Each module holds one operator with its own interface and, below it, the query
``(spark, folder) -> DataFrame`` that applies it to a whole table of the folder.
Nothing outside this package imports it.
"""
