"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, they read `doc_id` (a long) and `text` and ignore other columns. Nothing else in
the library depends on this package.
"""
