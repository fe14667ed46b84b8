"""Operators that prepare text for training language models, one module each.

Every operator takes and returns DataFrames.  Beside it stands a function of
``(spark, folder)`` that applies it to a whole table with production settings.
"""
