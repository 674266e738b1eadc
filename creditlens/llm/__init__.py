"""Operators that prepare text for training language models.

Each module holds one operator over a whole table of documents, pages or
vectors; ``jobs`` applies them to a folder of tables.
"""
