"""Predefined jobs over a directory of tables: each takes ``(spark, data_dir)``, returns a DataFrame.

``data_dir`` is either a store or a directory with one ``<table>.parquet`` per table. It is never
modified: jobs that write use a new store or directory at ``out_dir``, by default under the shared
directory.

Other options are keyword arguments. ``now`` defaults to the fixed ``REPORT_TIME`` so that results
are reproducible; the CLI passes the current time. The ``*_sql`` modules compute the same results in
DuckDB SQL, as an independent check.
"""

from datetime import datetime

REPORT_TIME = datetime(2024, 3, 15, 18)
LOG_YEAR = REPORT_TIME.year
