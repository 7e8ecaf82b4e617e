"""Preparation of text corpora for language-model training.

Each module holds one operator with its own interface; ``queries`` applies the
operators to a folder of corpus tables with production parameters.
"""
