"""Operators that turn a table of documents into training data for language models.

A document table has the columns `doc_id` and `text`; some operators also read `lang` or `source`. Nothing else in
the library depends on this package.
"""
