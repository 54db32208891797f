"""Predefined reports and jobs over a folder of Parquet tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also accept an
``output_dir``; see ``inputs.resolve_output_folder`` for the default location.

Each ``x_sql`` module contains the DuckDB reference queries that tests compare with module ``x``.
"""
