"""Jobs and reports exposed as ``(spark, folder) -> DataFrame`` functions over a folder of exported tables.

The input folder is never modified. Queries that run a job write to tables in shared scratch space
and return the job's output.
"""
