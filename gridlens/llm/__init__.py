"""Operators that turn a raw text corpus into training data for language models.

Each module holds one operator: functions from DataFrames to a DataFrame, with
the id and text columns as parameters.  ``queries`` applies them to the tables
of a folder with production settings.
"""
