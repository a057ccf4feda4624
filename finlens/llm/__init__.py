"""Operators that prepare text and vectors for training language models.

Each module holds one operator over a DataFrame and the job that applies it
to the tables of a warehouse folder.  Texts that are NULL count as empty
unless a docstring says otherwise, and columns that an operator doesn't name
are ignored.
"""
