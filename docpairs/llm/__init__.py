"""Operators that prepare training data for language models.

Nothing else in the library imports this subpackage. Each module holds one
operator; ``jobs`` applies them to the tables of a dataset folder.
"""
