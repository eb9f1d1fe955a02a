"""Whole jobs: read the tables from a folder, run the transforms, write sinks.

Every job has the form ``job(spark, tables_dir, **parameters) -> DataFrame``.
Jobs that write a table write it below an output folder (by default a fresh
folder under the session's shared scratch root) and return what they read
back, so the returned frame is what a downstream reader would see.
"""
