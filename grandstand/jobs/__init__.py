"""Batch jobs that write files and tables.

Each job takes ``(spark, data_dir, output_dir)``, writes its outputs and returns a summary DataFrame.
``output_dir`` defaults to a new directory under the shared working directory. Jobs are idempotent: rerunning
one after an interruption produces the same outputs.
"""
