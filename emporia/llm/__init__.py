"""Operations that prepare text, web pages and vectors for model training.

Every module holds one operator that takes and returns DataFrames.  The whole
jobs over a folder of tables are in ``queries``.  Nothing else in the library
imports this package.
"""
