"""Operators that prepare a text corpus for language model training: filtering, deduplication, mixing, tokenization.

Operators take DataFrames with integer ids and read only the specified columns, so other columns may have any name.
``queries`` applies each operator to a folder of tables. Nothing else in the library depends on this package.
"""
