"""Batch analyses, declared as DataFrame plans.

Each analysis provides a DataFrame transformation, and a query function that takes `(spark, data_dir)`
and applies the transformation to the tables in that directory.
"""
