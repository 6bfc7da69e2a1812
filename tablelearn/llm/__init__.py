"""Preparing text corpora for training language models.

Each module holds one operator on DataFrames: language identification, quality scoring, chat
formatting, near-duplicate grouping, main-text extraction, URL filtering, sequence packing,
boilerplate lines, document fingerprints and benchmark leaks.  ``queries`` applies them to
the tables of a folder.  Nothing else in the library imports this package.
"""
