"""Preparing text, vectors and web pages for training language models.

Each module holds one operator with its own interface; ``jobs`` applies them to stored tables.
Nothing else in the library imports this package.
"""
