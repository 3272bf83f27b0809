"""Batch jobs.

Each job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that also write files
put them in ``output``, which defaults to a new directory under ``spark.checkpoint.dir``. If a job can be expressed
in SQL, an adjacent ``<job>.sql`` holds the DuckDB reference query, and the tests compare the two results.
"""
