"""Operators that prepare text for training language models.

Each module holds one operator with a general interface over DataFrames and a thin query of
``(spark, data_dir)`` that runs it over the stored tables.  Nothing else in the library imports
this subpackage.
"""
