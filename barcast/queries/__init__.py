"""Predefined reports and job runs over a folder of input tables. Each query takes `(spark, data_dir)`.

Queries that run a job use a new warehouse in the session's scratch space and return the stored output. The
`sql` folder holds DuckDB reference implementations of many queries, used to verify the results independently.
"""
