"""Preparation of text corpora for language-model training.

Each module holds one operator with its own interface; ``queries`` applies the
operators to the tables ``documents``, ``pages`` and ``benchmark``.
"""
