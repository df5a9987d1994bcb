"""Session-level helpers: the shared work folder and the run clock.

Jobs that must cut lineage or write intermediate tables do so under the
folder the cluster names in ``spark.checkpoint.dir``, which every executor can
reach. Only a local-mode session with no such setting gets a private temporary
folder, so tests and single-machine runs work without configuration.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide work folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh temporary
    folder is made and registered; on a cluster the setting is required.
    """
    path = spark.conf.get(CHECKPOINT_KEY, None)
    if path:
        return path.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} to a folder every executor can reach before running this job"
        )
    path = tempfile.mkdtemp(prefix="tablesmith-")
    spark.conf.set(CHECKPOINT_KEY, path)
    sc.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared work folder."""
    return f"{shared_dir(spark)}/tablesmith/{job}/{uuid.uuid4().hex}"


def timestamp_literal(value: dt.datetime):
    """A timestamp ``Column`` for a naive UTC ``value``, independent of any time zone setting."""
    from pyspark.sql import functions as F

    epoch = dt.datetime(1970, 1, 1)
    micros = (value - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class RunClock:
    """The load time stamped on the rows of one run, and the time each of its steps ends.

    ``load_time`` is a naive UTC timestamp; a fixed value makes reruns repeatable.
    """

    load_time: dt.datetime = field(default_factory=utc_now)
    started: float = field(default_factory=time.monotonic, compare=False)

    def now(self) -> dt.datetime:
        """The load time plus what has passed since this clock was made."""
        return self.load_time + dt.timedelta(seconds=time.monotonic() - self.started)

    @property
    def run_day(self) -> str:
        return self.load_time.strftime("%Y-%m-%d")
