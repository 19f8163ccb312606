"""Operators that prepare text corpora for training language models.

Each module holds one operator as ``DataFrame -> DataFrame`` functions with their
own parameters; ``jobs`` applies them to whole tables of a folder.
"""
