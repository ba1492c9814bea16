"""Batch reports and jobs.

Functions that take ``(spark, data_dir)`` run end to end on the tables in that directory. Those that also
take ``output`` write their tables there, defaulting to a new directory in the shared workspace.
All other functions take and return DataFrames.
"""
