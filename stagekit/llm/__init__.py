"""Operators that clean, deduplicate and mix text corpora for language-model training.

Nothing else in the library imports this package.
"""
