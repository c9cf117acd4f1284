"""Predefined jobs over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Jobs that write output also take `output_dir`. It defaults to scratch space, which lasts for the
lifetime of the Spark application. Each module has a companion `<module>_sql` with equivalent DuckDB
queries for the jobs that can be expressed in SQL.
"""

JOB_MODULES = (
    "study",
    "loading",
    "preparation",
    "profiles",
    "effects",
    "tuning",
    "errors",
    "recommendations",
    "latent",
    "streams",
)
