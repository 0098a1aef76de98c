"""End-to-end jobs. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that write output take ``out_dir``. Later runs with the same ``out_dir`` reuse the existing
output. If it is omitted, the job uses a new directory under ``spark.checkpoint.dir``.

The ``.sql`` files alongside the jobs are reference implementations in plain DuckDB SQL, not
designed to scale. The tests compare each job's output with its reference query.
"""
