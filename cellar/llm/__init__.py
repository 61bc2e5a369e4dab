"""Operators that turn a crawl of raw texts into language-model training data.

Each module holds one operator that takes and returns DataFrames. ``queries`` applies them, with
production settings, to the tables of a data folder.
"""
