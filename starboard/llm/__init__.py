"""Operators that prepare text, conversations and vectors for language-model training.

Each module holds one operator over DataFrames and the job that applies it to a
folder of tables.  Nothing else in the library depends on this subpackage.
"""
