"""Operators that prepare a text corpus for language-model training.

Every operator takes DataFrames and column names, keeps its work in Spark
tasks and states in its docstring what it does with nulls, empty and very
long texts, ties, repeated rows and empty tables. ``queries`` applies each
operator to a folder of tables.
"""
