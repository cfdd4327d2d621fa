"""End-to-end jobs that read raw input from a path and write tables and a report to an output directory.

An input path ending in ``.parquet`` is read as a table; any other is a text file, a directory of text files or a glob.
Output tables are plain Parquet.
"""
