"""Where jobs keep what they write: checkpoints, report tables and stream state.

Everything lives under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh folder of its own.

Report tables and the tables that streams keep are folders of runs, written by
Spark's own Parquet writer.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RUN_COLUMN = "run_id"
_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this application's checkpoints and tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        root = configured.rstrip("/")
    else:
        sc = spark.sparkContext
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by the cluster"
            )
        app = sc.applicationId
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="cohortlens-")
        root = _LOCAL_ROOTS[app]
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{root}/checkpoints")
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its
    lineage, so later uses read the stored rows instead of recomputing (and
    survive the loss of the executors that computed them)."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_id() -> str:
    """A run id that sorts by creation time."""
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


class RunTable:
    """A Parquet table of which every write is a run folder of its own.

    Layout: ``<path>/[<part>/]run_id=<run>/part-*.parquet``.  The newest run that
    Spark marked as finished counts, for each part if there are any.  So a rerun
    replaces the rows of its part, an empty one included, and no file is ever
    deleted or changed; a run that died halfway is never read.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, part: str = "") -> None:
        df.write.parquet("/".join(filter(None, (self.path, part, f"{RUN_COLUMN}={new_run_id()}"))))

    def runs(self) -> list[str]:
        """The folder of the newest finished run of each part."""
        jvm = self.spark.sparkContext._jvm
        newest = {}
        for pattern in (f"{RUN_COLUMN}=*", f"*/{RUN_COLUMN}=*"):
            marker = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{pattern}/_SUCCESS")
            found = marker.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marker)
            for run in sorted(status.getPath().getParent().toString() for status in found or ()):
                newest[run.rpartition("/")[0]] = run
        return list(newest.values())

    def read(self) -> DataFrame:
        """The table's rows; empty before the first run if the schema is known."""
        runs = self.runs()
        if not runs and self.schema is None:
            raise FileNotFoundError(f"no finished run under {self.path}")
        if not runs:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read if self.schema is None else self.spark.read.schema(self.schema)
        return reader.parquet(*runs)


def table_location(spark: SparkSession, name: str, source: str = "") -> str:
    """Default folder of a named output table under the shared root, one per
    source location."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/tables/{name}/{tag}"
