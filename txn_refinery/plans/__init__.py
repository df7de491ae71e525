"""Whole jobs: each reads its inputs from paths, runs on Spark and returns or writes tables.

Functions named after a report take ``(spark, tables)``, where ``tables`` is the folder holding
the input tables as ``<name>.parquet``; jobs that write files take their output folders from
``spark.checkpoint.dir`` (see ``sources.storage.new_work_dir``).
"""
