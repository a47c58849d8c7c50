"""Operators that prepare a text corpus for language-model training.

Each module holds one operator and the job that applies it to the
``documents`` table.  Nothing outside this subpackage imports it.
"""
