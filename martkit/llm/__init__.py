"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames with its own general interface; the
``queries`` module binds them to the tables of a corpus folder.
"""
