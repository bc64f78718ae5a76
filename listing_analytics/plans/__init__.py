"""Runnable jobs: each reads named tables from a folder, runs one plan and writes its sinks.

Every ``run_*`` function takes ``(spark, tables_dir)`` plus keyword
parameters with defaults, and returns the job's result as a DataFrame.
"""
