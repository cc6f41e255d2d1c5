"""Operators that turn crawled pages and documents into training data for language models.

Each operator is a function that takes DataFrames and column names; ``jobs`` applies them to a directory of tables.
Operators that add columns overwrite input columns of the same name and pass all others through.
Nothing else in the library imports this package.
"""
