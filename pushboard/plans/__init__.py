"""Ready-made jobs over a folder of input tables, one function per job.

Each job takes a session and the folder holding the input Parquet tables
(``<folder>/<name>.parquet``) and returns a DataFrame.
"""
