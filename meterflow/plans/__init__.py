"""End-to-end jobs over a folder of input tables.

Each job takes ``(spark, tables_dir)``, reads the Parquet tables it needs from
that folder and returns a lazy DataFrame. Jobs that write layers, side tables
or shares do so under a fresh folder below the session's shared
``spark.checkpoint.dir`` and return what they wrote, read back.

Where a job's result can be stated in SQL, a ``*_SQL`` constant beside it
holds a DuckDB statement over the same tables (registered as views under their
table names); the tests compare the two.
"""
