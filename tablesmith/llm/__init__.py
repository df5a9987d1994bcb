"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface, and a thin job
``job(spark, source_dir)`` that applies it to the ``documents`` or
``conversations`` table. Spark reads, partitions and shuffles the rows; inside a
task, numpy works on one slice of texts at a time, so memory does not depend on
the size of a partition.
"""
