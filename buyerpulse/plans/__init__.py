"""Spark jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Jobs that write output also accept `out_dir`. If it is omitted, they write to a new directory under the
cluster's `spark.checkpoint.dir`.
"""
