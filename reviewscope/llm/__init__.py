"""Operators that prepare web-scale text for language-model training.

Each module holds one operator with a general interface, plus a job with the
signature ``(spark, data_dir) -> DataFrame`` that runs it over a stored table.
"""
