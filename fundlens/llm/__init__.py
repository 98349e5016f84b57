"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames; ``jobs`` applies them to a
folder of tables.  Throughout, a word is a run of characters other than the
six ASCII white-space characters, and a null text counts as an empty one.
"""
