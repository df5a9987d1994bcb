"""The bank-feed and marketing-campaign warehouse jobs.

``bank`` holds the configuration as data; the ``*_jobs`` modules hold one
function per job, each taking ``(spark, source_dir)`` where ``source_dir`` is
a folder of Parquet source tables, and returning a ``DataFrame``.
"""
