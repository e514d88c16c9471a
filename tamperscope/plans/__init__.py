"""Complete jobs: each reads the tables of a folder and returns one result.

Every job takes ``(spark, folder)``, where ``folder`` holds the monitor's
tables as ``<name>.parquet``, and returns a lazy DataFrame.
"""
