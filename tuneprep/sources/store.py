"""A job's output store: plain Spark tables partitioned by write batch and committed atomically.

A batch writes data files to ``<folder>/<table>/batch=<n>/`` and then one commit marker to ``<folder>/_done``, which
acts as a multi-table ``_SUCCESS`` file. Readers skip uncommitted batches, so a job that fails midway leaves the
previous state readable. Nothing is ever deleted; expiring replaced batches is up to the directory's owner. Each
directory belongs to one job and supports one writer at a time.
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, raise_error, when, xxhash64
from pyspark.sql.types import StructType

from tuneprep.filesystem import list_names, publish_text, read_text
from tuneprep.operators.relational import (
    build_key_range_filter,
    get_latest_records,
    union_all,
)

# A commit marker's suffix indicates whether its batch appends to or replaces earlier batches.
ADDS, REPLACES = ".adds", ".replaces"


@dataclass(frozen=True)
class Table:
    """Definition of an output table. Writes append rows by default.

    With a ``key``, writes act as upserts: reads return each key's row from its latest batch. A ``whole`` table is
    small enough to be written as a full snapshot every time, and only its latest batch is read. Tables that differ
    in ``outcome`` share a name and are stored as separate partitions, so they can be written in a single pass.
    """

    name: str
    schema: str
    key: Sequence[str] = ()
    whole: bool = False
    partition_by: Sequence[str] = ()
    format: str = "parquet"
    outcome: str | None = None

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names


@dataclass(frozen=True)
class Commit:
    """An in-progress batch and the names of the tables it has written so far."""

    spark: SparkSession
    folder: str
    batch: int
    tables: set[str] = field(default_factory=set)

    def write(self, table: Table, df: DataFrame, **options: object) -> None:
        writer = (
            df.selectExpr(*table.columns).write.format(table.format).options(**options)
        )
        writer.partitionBy(list(table.partition_by)).save(
            _batch_path(self.folder, table, self.batch)
        )
        self.tables.add(table.name)

    def write_by_outcome(self, tables: Sequence[Table], df: DataFrame) -> None:
        """Write each row to the table that matches its ``outcome`` column."""
        output_df = df.select(
            "outcome",
            *dict.fromkeys(column for table in tables for column in table.columns),
        )
        self.write(
            Table(
                tables[0].name,
                output_df.schema.toDDL(),
                partition_by=["outcome", *tables[0].partition_by],
            ),
            output_df,
        )

    def written(self, table: Table) -> DataFrame:
        """Return the rows that this batch has written to ``table``."""
        return _load_batches(self.spark, self.folder, table, [self.batch]).drop("batch")


class Store:
    """Reads and writes the tables in one output directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def child(self, name: str) -> Store:
        """Return an independent store in a subdirectory."""
        return Store(self.spark, f"{self.folder}/{name}")

    def claim(self, name: str, value: object) -> None:
        """Record a setting that the stored rows depend on, or raise if a different value is already recorded."""
        stored_value = self.claimed(name)
        if stored_value is None:
            publish_text(self.spark, f"{self.folder}/_settings/{name}", str(value))
        elif stored_value != str(value):
            raise ValueError(
                f"{self.folder} holds results for a different {name}; use a new output folder"
            )

    def claimed(self, name: str) -> str | None:
        return read_text(self.spark, f"{self.folder}/_settings/{name}")

    @contextmanager
    def commit(self, replace: bool = False, note: str = "") -> Iterator[Commit]:
        """Commit the block's writes if it exits without error, appending to or replacing earlier batches.

        Batch IDs are timestamp-based to avoid colliding with files from a failed batch. ``note`` is stored in the
        commit marker.
        """
        commit = Commit(
            self.spark,
            self.folder,
            max(time.time_ns() // 10**6, max(self._done(), default=0) + 1),
        )
        yield commit
        for name in list_names(self.spark, self.folder) if replace else ():
            if name not in commit.tables and self._batches(Table(name, "")):
                raise ValueError(
                    f"this batch would hide {self.folder}/{name}; give each job its own folder"
                )
        publish_text(
            self.spark,
            f"{self.folder}/_done/{commit.batch:015d}{REPLACES if replace else ADDS}",
            note,
        )

    def note(self) -> str:
        """Return the note stored in the latest commit marker."""
        markers = self._done()
        return (
            read_text(self.spark, f"{self.folder}/_done/{markers[max(markers)]}")
            if markers
            else ""
        )

    def paths(self, table: Table) -> list[str]:
        """Return the table's data directories, oldest first, for use by external readers."""
        batch_paths = [
            _batch_path(self.folder, table, batch) for batch in self._batches(table)
        ]
        if table.outcome is None:
            return batch_paths
        partition_dir = f"outcome={table.outcome}"
        return [
            f"{path}/{partition_dir}"
            for path in batch_paths
            if partition_dir in list_names(self.spark, path)
        ]

    def read(self, table: Table) -> DataFrame:
        """Read a snapshot of the table; batches committed later are not visible in the result."""
        batches = self._batches(table)
        df = _load_batches(self.spark, self.folder, table, batches)
        if table.key and len(batches) > 1:
            df = get_latest_records(df, table.key, ["batch"])
        return df.selectExpr(*table.columns)

    def read_near(self, table: Table, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Read a superset of the stored rows matching ``df`` on ``keys``, using a key range filter to skip data."""
        stored_df = self.read(table)
        return (
            stored_df.where(build_key_range_filter(df, keys))
            if self._batches(table)
            else stored_df
        )

    def unseen(self, df: DataFrame, key: str, *tables: Table) -> DataFrame:
        """Return rows whose ``key`` is in none of ``tables``, deduplicated by key and with a ``digest`` hash to store.

        A key already stored with a different digest fails the job, which would otherwise reuse a stale result.
        """
        deduplicated_df = df.dropDuplicates([key]).withColumn(
            "digest", xxhash64(*df.columns)
        )
        stored_dfs = [
            self.read(table).select(key, "digest")
            for table in tables
            if self._batches(table)
        ]
        if not stored_dfs:
            return deduplicated_df
        stored_digests = (
            union_all(stored_dfs)
            .where(build_key_range_filter(df, [key]))
            .toDF(key, "held")
        )
        conflict_message = format_string(
            f"%s holds a different row of {key} %s; use a new folder",
            lit(self.folder),
            key,
        )
        is_new = when(
            col("held") != col("digest"), raise_error(conflict_message)
        ).otherwise(col("held").isNull())
        return (
            deduplicated_df.join(stored_digests, key, "left").where(is_new).drop("held")
        )

    def rewrite(self, *tables: Table) -> None:
        """Compact all batches into one, sorted to enable data skipping on key lookups."""
        with self.commit(replace=True, note=self.note()) as commit:
            for name in dict.fromkeys(table.name for table in tables):
                first_table, *_ = variants = [
                    table for table in tables if table.name == name
                ]
                sort_columns = [
                    *first_table.partition_by,
                    *(first_table.key or first_table.columns[:2]),
                ]
                if first_table.outcome is None:
                    commit.write(
                        first_table, self.read(first_table).orderBy(*sort_columns)
                    )
                else:
                    df = union_all(
                        [
                            self.read(variant).withColumn(
                                "outcome", lit(variant.outcome)
                            )
                            for variant in variants
                        ]
                    )
                    commit.write_by_outcome(
                        variants, df.orderBy("outcome", *sort_columns)
                    )

    def _done(self) -> dict[int, str]:
        """Return commit marker names by batch ID, excluding replaced batches."""
        markers = {}
        for marker in list_names(self.spark, f"{self.folder}/_done"):
            if marker.endswith(REPLACES):
                markers.clear()
            if marker.endswith((ADDS, REPLACES)):
                markers[int(marker.partition(".")[0])] = marker
        return markers

    def _batches(self, table: Table) -> list[int]:
        batch_dirs = set(list_names(self.spark, f"{self.folder}/{table.name}"))
        batches = [batch for batch in self._done() if f"batch={batch}" in batch_dirs]
        return batches[-1:] if table.whole else batches


def _batch_path(folder: str, table: Table, batch: int) -> str:
    return f"{folder}/{table.name}/batch={batch}"


def _load_batches(
    spark: SparkSession, folder: str, table: Table, batches: Sequence[int]
) -> DataFrame:
    if not batches:
        return spark.createDataFrame([], table.schema).limit(0)
    schema = f"{table.schema}, outcome string" if table.outcome else table.schema
    reader = (
        spark.read.format(table.format)
        .schema(schema)
        .options(basePath=f"{folder}/{table.name}", mode="FAILFAST")
    )
    df = reader.load([_batch_path(folder, table, batch) for batch in batches])
    return (
        df.where(col("outcome") == table.outcome).drop("outcome")
        if table.outcome
        else df
    )
