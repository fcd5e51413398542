"""Operators that prepare web text for language-model training.

Each module holds one operator with its own general interface; ``jobs`` applies
them to whole tables. Nothing else in the library imports this package.
"""
