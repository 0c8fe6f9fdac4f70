"""End-to-end jobs. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

Jobs that persist results also take ``output_dir``. Rerunning with the same directory reuses completed
stages. If it is omitted, results are written to a new directory under ``spark.checkpoint.dir``.
"""
