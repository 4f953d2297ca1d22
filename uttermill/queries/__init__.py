"""Every job and report with its default settings, as a function of ``(spark, data_dir)``.

``data_dir`` holds the tables of :mod:`uttermill.sources.tables`. Functions that write also take an
``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.

Where a result can be expressed in SQL, a constant next to the function holds the equivalent DuckDB
query, and the tests compare the two.
"""
