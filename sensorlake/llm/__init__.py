"""Preparing text and conversations for training language models.

Every operator takes DataFrames and returns DataFrames.  Columns an operator
does not name are ignored, so extra columns never clash with its own.
"""
