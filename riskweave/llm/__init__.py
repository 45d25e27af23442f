"""Preparation of language-model training data: filters, deduplication, formatting and packing.

Every module holds one operator with a general interface and, where a table of
the corpus is its usual input, a job of the form ``(spark, data_dir) ->
DataFrame`` that applies it to that whole table.
"""
