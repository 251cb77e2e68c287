"""Micro-batch sinks that are idempotent per batch id, and helpers to run a stream.

A replayed micro-batch (after a stop between writing and committing) carries the
same batch id and the same rows. A writer publishes ``batch=<id>`` once. It still reads
a replayed batch in full, since Spark only commits state that was computed, and then
drops the copy.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelstats.session import is_dir, list_subdirs, path_exists, publish, remove_own_dir
from reelstats.sources import tables

_PREFIX = "batch="


def _version_name(batch_id: int) -> str:
    return f"{_PREFIX}{batch_id:012d}"


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> str | None:
    """Folder of the newest published version under ``path`` (of a batch below ``before``), or ``None``."""
    names = sorted(n for n in list_subdirs(spark, path) if n.startswith(_PREFIX) and ".staging" not in n)
    if before is not None:
        names = [n for n in names if n < _version_name(before)]
    return f"{path}/{names[-1]}" if names else None


def _publish_once(spark: SparkSession, staging: str, final: str) -> bool:
    """Publish a staged version, or drop it when an earlier run of the same batch has published."""
    if publish(spark, staging, final):
        return True
    remove_own_dir(spark, staging)
    return False


def read_latest(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The newest published version under ``path`` (see ``latest_version``); an empty table if there is none."""
    v = latest_version(spark, path, before)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(v)


class SnapshotSink:
    """``foreachBatch`` writer: publish ``transform(batch)`` as version ``batch=<id>``.

    Meant for complete-mode aggregations, whose every batch holds the whole
    current result. Older versions written by this process are removed once a
    newer one is published.
    """

    def __init__(self, path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
        self.path = path
        self.transform = transform or (lambda df: df)
        self._written: list[str] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        final = f"{self.path}/{_version_name(batch_id)}"
        staging = f"{final}.staging-{uuid.uuid4().hex[:12]}"
        self.transform(batch).write.mode("errorifexists").parquet(staging)
        if not _publish_once(spark, staging, final):
            return
        for old in self._written:
            remove_own_dir(spark, old)
        self._written = [final]


#: Which folder holds the current rows of each bucket of a keyed table, and how many buckets there are.
MANIFEST = T.StructType().add("bucket", T.IntegerType()).add("folder", T.StringType()).add("buckets", T.IntegerType())
#: Buckets of a new keyed table. Spark writes only those that a batch touches, so large tables need more.
BUCKETS = 64


def read_buckets(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current rows of a keyed table written by ``MergeSink``; an empty table if there is none."""
    folders = [r.folder for r in read_latest(spark, path, MANIFEST).collect()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


class MergeSink:
    """``foreachBatch`` writer that merges the rows of each batch into a table, which is all the state of its stream.

    The table is cut into ``buckets`` by a hash of ``keys``. ``merge`` gets the rows of a batch together with
    the stored rows of the buckets they fall into, with the column ``bucket``, and returns their new rows;
    rows of one bucket lie in one task, so grouping by ``bucket`` and more columns shuffles nothing. Buckets
    without a row in the batch keep their files. The manifest of the batch then names the current folder of
    each bucket, and publishing it makes the whole batch visible at once. A replayed batch finds its
    manifest and changes nothing. A table keeps the number of buckets it was started with. ``result``, if
    given, then publishes what it makes of the whole table.
    """

    def __init__(
        self,
        path: str,
        keys: Sequence[str],
        schema: T.StructType,
        merge: Callable[[DataFrame], DataFrame],
        result: SnapshotSink | None = None,
        buckets: int = BUCKETS,
    ):
        self.path = path
        self.keys = list(keys)
        self.schema = schema
        self.merge = merge
        self.result = result
        self.buckets = buckets
        self._written: list[str] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # A version published before a stop stands; the folders that it replaced may be gone.
        if not path_exists(batch.sparkSession, f"{self.path}/{_version_name(batch_id)}"):
            self._add(batch, batch_id)
        if self.result:
            self.result(read_buckets(batch.sparkSession, self.path, self.schema), batch_id)

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        final = f"{self.path}/{_version_name(batch_id)}"
        mark = uuid.uuid4().hex[:12]
        cols = [f.name for f in self.schema.fields]
        current = {r.bucket: r for r in read_latest(spark, self.path, MANIFEST, before=batch_id).collect()}
        buckets = next((r.buckets for r in current.values()), self.buckets)
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int").alias("bucket")
        both = batch.select(*cols)
        replaced: list[str] = []
        if current:
            touched = [r.bucket for r in both.select(bucket).distinct().collect()]
            replaced = [current[b].folder for b in touched if b in current]
        if replaced:
            both = both.unionByName(spark.read.schema(self.schema).parquet(*replaced))
        merged = self.merge(both.select(*cols, bucket).repartition(buckets, "bucket")).select(*cols, "bucket")
        rows = f"{self.path}/rows/{_version_name(batch_id)}-{mark}"
        merged.sortWithinPartitions("bucket").write.partitionBy("bucket").parquet(rows)
        written = {int(n.split("=")[1]): f"{rows}/{n}" for n in list_subdirs(spark, rows) if n.startswith("bucket=")}
        manifest = {b: r.folder for b, r in current.items()} | written
        staging = f"{final}.staging-{mark}"
        spark.createDataFrame([(b, folder, buckets) for b, folder in manifest.items()], MANIFEST).coalesce(1).write.parquet(staging)
        if not _publish_once(spark, staging, final):
            remove_own_dir(spark, rows)
            return
        for folder in {*replaced} & {*self._written}:
            remove_own_dir(spark, folder)
        self._written = [x for x in self._written if x not in replaced] + [*written.values()]


def run_until_caught_up(
    spark: SparkSession, *writers: DataStreamWriter, state_partitions: int | None = None
) -> list[StreamingQuery]:
    """Start each stream with an available-now trigger and wait until all finish.

    Every file present at start is processed (in as many micro-batches as the
    source options allow), then the query stops; the next call resumes from its
    checkpoint.

    ``state_partitions`` is the number of partitions of the streams' state (and
    shuffles). Spark records it in the checkpoint when a stream first starts and
    keeps it on restarts; by default it is the cluster's default parallelism (its
    cores). The session setting is changed for the duration of this call only,
    since a stream copies the session settings when its run begins.
    """
    n = state_partitions or spark.sparkContext.defaultParallelism
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        queries = [w.trigger(availableNow=True).start() for w in writers]
        for q in queries:
            q.awaitTermination()
    finally:
        spark.conf.set(key, before)
    return queries


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the files of table ``name`` in ``root``.

    The table may be a folder of Parquet files (``root/name.parquet/``), which new
    files join as they arrive, or a single file ``root/name.parquet``.
    """
    reader = spark.readStream.schema(tables.SCHEMAS[name]).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = tables.table_path(root, name)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)

