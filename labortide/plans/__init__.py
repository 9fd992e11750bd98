"""The study's jobs, each a composition of operators over DataFrames.

Every function takes DataFrames (or a SparkSession and paths) and returns a
DataFrame; nothing is collected on the driver. ``labortide.jobs`` binds them
to a folder of raw tables.
"""
