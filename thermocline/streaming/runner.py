"""Running Structured Streaming jobs to completion and keeping their results.

Every streaming job here writes through a checkpointed sink under the shared
checkpoint folder (``spark.checkpoint.dir``):

* append-only results use the file sink, which commits each micro-batch
  exactly once through its metadata log, or ``batch_id=<n>`` folders that a
  replay of the same micro-batch overwrites;
* tables that are kept up to date are merged with each micro-batch
  (:class:`StoredTable`).

A job run again with the same :class:`StreamPaths` goes on where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermocline.session import scratch_folder

BATCH_ID = "batch_id"
PART = "part"
COMPLETE = "_COMPLETE"
#: Parts of a stored table that is expected to stay small; a large one takes more.
TABLE_PARTS = 8


@dataclass(frozen=True)
class StreamPaths:
    """Checkpoint and output folders of one streaming job."""
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def output(self, name: str = "out") -> str:
        return f"{self.root}/{name}"


def new_paths(spark: SparkSession, job: str) -> StreamPaths:
    return StreamPaths(scratch_folder(spark, job))


def run_to_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet") -> None:
    """Append what has arrived to files with exactly-once commits."""
    (stream.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
     .option("path", path).trigger(availableNow=True).start().awaitTermination())


def run_foreach_batch(stream: DataFrame, func: Callable[[DataFrame, int], None], checkpoint: str,
                      output_mode: str = "append") -> StreamingQuery:
    """Hand what has arrived to ``func``, micro-batch by micro-batch."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(func)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def idempotent_batch_writer(outputs: dict[str, Callable[[DataFrame], DataFrame]],
                            paths: StreamPaths, fmt: str = "parquet",
                            also: Callable[[DataFrame, int], None] | None = None
                            ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing several outputs per micro-batch.

    The batch is persisted once and each output is written to
    ``<output>/batch_id=<n>``; a replayed batch overwrites its own folder.
    ``also`` gets the persisted batch after that.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, make in outputs.items():
                (make(batch).write.mode("overwrite").format(fmt)
                 .save(f"{paths.output(name)}/{BATCH_ID}={batch_id}"))
            if also:
                also(batch, batch_id)
        finally:
            batch.unpersist()
    return write


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by :func:`idempotent_batch_writer`; none if no
    micro-batch has been written yet."""
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(f"{path}/{BATCH_ID}=*").drop(BATCH_ID)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """What a query with one stateful step holds in its state store: ``key`` and
    ``value``, by the columns that it groups by and its aggregates."""
    return spark.read.format("statestore").load(checkpoint)


@dataclass
class StoredTable:
    """A table that every micro-batch merges its rows into.

    Rows lie in ``parts`` by a hash of ``keys``, and a batch only reads and writes
    anew the parts that hold keys of its own.  It reads what earlier batches left,
    so replaying it changes nothing, and a version counts once it is complete, so a
    stop at any point does no harm.  Parts that this object wrote and that no replay
    can need any more are removed.  Choose ``parts`` by the size that the table will
    have; it can't change later.  With ``named_parts`` the only key, a whole number
    without nulls, names the part, and merging may move rows to new parts.
    """
    path: str
    schema: str
    keys: tuple[str, ...] = ()
    parts: int = 1
    named_parts: bool = False
    written: list[tuple[int, set[int]]] = field(default_factory=list)

    def _folder(self, version: int, part: int | None = None) -> str:
        return f"{self.path}/version={version}" + ("" if part is None else f"/{PART}={part}")

    def known_parts(self, spark: SparkSession, before: int | None = None) -> set[int]:
        return set(self._newest(spark, before))

    def _newest(self, spark: SparkSession, before: int | None) -> dict[int, int]:
        """The version of each part that is there."""
        found = _matching(spark, f"{self.path}/version=*/{{{COMPLETE},{PART}=*}}")
        complete = {int(version.split("=")[1]) for *_, version, name in found if name == COMPLETE}
        newest: dict[int, int] = {}
        for *_, version, name in found:
            number = int(version.split("=")[1])
            if name != COMPLETE and number in complete and (before is None or number < before):
                part = int(name.split("=")[1])
                newest[part] = max(number, newest.get(part, number))
        return newest

    def read(self, spark: SparkSession, before: int | None = None, parts: set[int] | None = None) -> DataFrame:
        """The newest rows (before those of batch ``before``), if any, of the whole
        table or of some parts."""
        folders = [self._folder(version, part) for part, version in self._newest(spark, before).items() if parts is None or part in parts]
        return spark.read.schema(self.schema).parquet(*folders) if folders else spark.createDataFrame([], self.schema)

    @property
    def is_cut(self) -> bool:
        return self.parts > 1 or self.named_parts

    def part(self) -> Column:
        """The part that a row belongs to."""
        if self.named_parts:
            return F.col(self.keys[0])
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int") if self.parts > 1 else F.lit(0)

    def parts_of(self, rows: DataFrame) -> set[int]:
        return {part for part, in rows.select(self.part()).distinct().collect()} if self.is_cut else {0}

    def _write(self, rows: DataFrame, version: int, parts: set[int]) -> set[int]:
        """Write a version of ``parts``, and return these and any new ones."""
        spark, parted = rows.sparkSession, rows.withColumn(PART, self.part())
        (parted.repartition(PART) if self.is_cut else parted).write.mode("overwrite").partitionBy(PART).parquet(self._folder(version))
        # a part that has become empty takes the place of its older versions too
        filled = {int(name.split("=")[1]) for *_, name in _matching(spark, f"{self._folder(version)}/{PART}=*")}
        for mark in [*(f"{PART}={part}/{COMPLETE}" for part in parts - filled), COMPLETE]:
            path = spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder(version)}/{mark}")
            path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, True).close()
        return parts | filled

    def start_with(self, rows: DataFrame) -> None:
        """Contents before the first micro-batch, unless there are some already."""
        if not self._newest(rows.sparkSession, None):
            self._write(rows, -1, set())

    def merge(self, rows: DataFrame, batch_id: int, how: Callable[[DataFrame, DataFrame], DataFrame]) -> set[int]:
        """Write ``how(rows so far, rows)`` for the parts that ``rows`` belong to, and
        return these."""
        spark = rows.sparkSession
        if self.is_cut:
            rows = rows.persist()
        try:
            touched = self.parts_of(rows)
            touched = self._write(how(self.read(spark, batch_id, touched), rows), batch_id, touched)
        finally:
            if self.is_cut:
                rows.unpersist()
        self.written.append((batch_id, set(touched)))
        for version, parts in self.written:
            for part in [p for p in parts if any(version < later < batch_id and p in newer for later, newer in self.written)]:
                parts.remove(part)
                folder = spark._jvm.org.apache.hadoop.fs.Path(self._folder(version, part))
                folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        self.written = [(version, parts) for version, parts in self.written if parts]
        return touched


def _matching(spark: SparkSession, pattern: str) -> list[list[str]]:
    """Names along the path of each file or folder that matches."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return [str(f.getPath()).split("/") for f in path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or ()]


def replace_by_key(keys: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Merge by taking new rows in place of those with the same keys."""
    return lambda table, rows: table.join(rows.select(*keys), keys, "left_anti").unionByName(rows)
