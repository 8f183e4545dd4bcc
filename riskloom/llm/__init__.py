"""Operators that prepare text for language-model training.

Each module holds one operator with its own general interface, and a job function of
``(spark, data_dir)`` that applies it to a whole table of a data folder.
"""
