"""tablesmith: profile, clean, check and load tabular data as Spark jobs.

The package is a set of plain functions over ``DataFrame`` and ``Column``:

* ``tablesmith.functions`` — column expressions that parse and test raw text;
* ``tablesmith.sources`` — readers for Parquet, CSV and JDBC sources with declared schemas;
* ``tablesmith.sinks`` — a versioned file warehouse with safe full refresh, audit and report writers;
* ``tablesmith.operators`` — mapping, profiling, integrity checks, merges, sketches and models;
* ``tablesmith.plans`` — the bank-feed and marketing-campaign warehouse load built from them;
* ``tablesmith.streaming`` — the same feed rules applied to a stream of landed files.

Nothing runs at import time; every entry point takes the caller's ``SparkSession``.
"""

__version__ = "0.1.0"
