"""meterflow: Spark-native analytics for half-hourly electricity meter readings.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``),
column expressions (``functions``), readers and writers (``sources``),
Structured Streaming jobs (``streaming``) and end-to-end jobs over a folder of
tables (``plans``).
"""

__version__ = "0.1.0"
