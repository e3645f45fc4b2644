"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own parameters and real outputs; ``queries`` applies them
to whole tables.  Nothing else in the library imports this package.
"""
