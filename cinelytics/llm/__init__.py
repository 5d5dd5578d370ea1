"""Operators that prepare text for training language models.

Each module holds one operator with an interface of its own; :mod:`queries`
applies them to whole tables. Nothing else in the library imports this package.
"""
