"""Operators that prepare a text corpus and its embeddings for training language models.

The subpackage is optional: nothing else in the library imports it.
"""
