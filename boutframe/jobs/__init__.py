"""Job entry points. Each takes a SparkSession and a folder of input tables, and returns a DataFrame.

Jobs that persist their own tables also take an ``output_dir``, which defaults to a new folder under
``spark.checkpoint.dir``. Jobs never modify their inputs.
"""
