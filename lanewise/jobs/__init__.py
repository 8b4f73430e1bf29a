"""Batch jobs that read files and print a report or write a result.

Each job has an entry point that takes input and output paths, and a `(spark, data_dir)` query function
that runs it on the tables in a data directory, writes to a new directory in the shared workspace and
returns the result.
"""
