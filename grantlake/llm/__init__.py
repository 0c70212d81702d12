"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Reports ignore any
other columns and filters pass them through, regardless of name. Most operators scan their input
more than once, so it should be a materialized table.
"""
