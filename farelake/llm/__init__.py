"""Preparation of text corpora for training language models.

Each module is one operation on a DataFrame of documents (or vectors); the
rest of the library does not depend on this subpackage.
"""
