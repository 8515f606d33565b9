"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface; :mod:`paysift.llm.jobs` applies them to the
tables of a folder. Operators read only the columns they name, so further columns of a table never clash with
theirs, and a null text counts as an empty one unless an operator says otherwise.
"""
