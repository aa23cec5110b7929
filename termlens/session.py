"""Session-level helpers: shared folders, parallelism and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Most rows a side table may have to be collected and broadcast. Category
#: tables (documents per label) are far below this; a bigger one is joined
#: with a shuffle instead.
MAX_BROADCAST_ROWS = 100_000


def shared_folder(spark: SparkSession) -> str:
    """The folder every executor can reach, as the session's settings name it.

    Jobs that persist state (stored counts, stream checkpoints, cut lineage)
    write below it. It is ``spark.checkpoint.dir`` or what
    ``SparkContext.setCheckpointDir`` was given, and the warehouse folder
    where neither is set, which then also becomes the checkpoint folder.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/shared"
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder below the shared folder for one run's files."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once below the shared folder and return the written table.

    Later steps read the table instead of computing it again, also after
    executors are lost.
    """
    folder = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def spread(df: DataFrame) -> DataFrame:
    """Make sure a text table is processed by all cores.

    A small input stored as a single file or row group is read by one task;
    tokenizing it would then run on one core. Such inputs are spread round
    robin over the default parallelism. Inputs that already have enough
    splits (any large table) are left alone, so raw text is never shuffled
    at scale, and so are results of a shuffle, whose partitions Spark sizes
    itself while it runs.
    """
    if df._jdf.queryExecution().executedPlan().nodeName() == "AdaptiveSparkPlan":
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> tuple[DataFrame, int | None]:
    """Return ``(table, rows)`` for a side input of a join.

    The table is computed once; when it has at most ``max_rows`` rows its
    rows are brought to the driver (a proven, small bound) and it comes back
    as a broadcast local table with its row count. Otherwise the original
    DataFrame comes back unchanged with ``None``, and the join shuffles.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) <= max_rows:
        local = df.sparkSession.createDataFrame(rows, df.schema)
        return F.broadcast(local), len(rows)
    return df, None


def is_missing_path(error: Exception) -> bool:
    """True when ``error`` says that a path to read does not exist (and nothing else)."""
    return isinstance(error, AnalysisException) and error.getCondition() == "PATH_NOT_FOUND"
