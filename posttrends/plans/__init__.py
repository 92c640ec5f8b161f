"""Runnable jobs. Each takes ``(spark, tables_dir)``: it reads the stored
tables from ``tables_dir`` (one ``<name>.parquet`` per table), runs the
operators and writes its outputs under a fresh folder of the session's
work location (or ``out_dir`` when given); it returns the result
DataFrame."""
