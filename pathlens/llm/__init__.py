"""Preparation of text corpora for language-model training.

Each module holds one operator with its own interface (``DataFrame`` in, ``DataFrame`` out) and a
job that applies it to the tables of a source folder. Nothing else in the package imports this one.
"""
