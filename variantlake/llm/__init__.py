"""Text-corpus operators for preparing training data.

Each module holds one operator that takes and returns DataFrames. ``queries``
applies them to the tables of a folder. Nothing else in the library imports
this package.
"""
