"""Tables backed by plain Parquet directories, for clusters without a transactional table format.

Parquet files are immutable, and overwriting a directory deletes the old data before the new data
is committed. Both table types therefore write to a staging directory and commit by renaming it.
They require a file system with atomic renames and a single writer. Neither ever deletes a file.
"""

import json
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, substring_index
from pyspark.sql.types import StringType, StructType

from freightlake.functions.clock import utc_date
from freightlake.operators.bitmaps import (
    FILE,
    build_row_bitmaps,
    apply_bloom_filter,
    exclude_by_bitmaps,
    with_row_positions,
)
from freightlake.operators.keyed import collect_distinct_strings
from freightlake.operators.skew import fits_broadcast
from freightlake.runtime.files import Folder
from freightlake.runtime.scratch import scratch_scope
from freightlake.schema import extend
from freightlake.sources.datasets import stream_parquet
from freightlake.sources.tables import BatchId, Layout

_DAY_PARTITION_COLUMN = "utc_day"
_NULL_DAY_PARTITION = "unknown"
_UP_TO_PREFIX = "up-to-"
_DATA_DIR = "rows"
_MARKER_FILE = f"{_DATA_DIR}/_marker.json"
_READY = "_ready"
_OUTDATED_FILE = "outdated.json"

# Spark underestimates the key size of wide, compressed rows, so also cap broadcasts by key count.
_MAX_BROADCAST_KEYS = 250_000


class AppendFolder:
    """An :class:`~freightlake.sources.tables.AppendTable` with one subdirectory per batch.

    If ``day_of`` is set, batches are grouped by the maximum UTC date of that column. Unlike with
    Spark's streaming file sink, Parquet files that already exist in the directory are also part of
    the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day_of: str | None = None,
    ):
        self._spark = spark
        self._root = Folder(spark, path)
        self._schema = schema
        self._day_of = day_of

    def read(self) -> DataFrame:
        return _scan(
            self._spark, self._schema, [self._root.path] if self._root.exists() else []
        )

    def read_recent(self, start_date: str) -> DataFrame:
        names = self._root.names("[^_.]*")
        recent = [
            name
            for name in names
            if not _UP_TO_PREFIX <= name < _UP_TO_PREFIX + start_date
        ]
        if recent == names:
            return self.read()
        return _scan(
            self._spark, self._schema, [self._root.child(name) for name in recent]
        )

    def stream(self) -> DataFrame:
        return stream_parquet(self._spark, self._root.path, self._schema)

    def append(self, df: DataFrame, batch_id: BatchId) -> DataFrame:
        name = f"batch-{batch_id}"
        batch_glob = f"{_UP_TO_PREFIX}*/{name}" if self._day_of else name
        if not self._root.names(batch_glob):
            staging_dir = self._root.draft_name()
            df.select(*self._schema.names).write.parquet(self._root.child(staging_dir))
            self._root.rename(
                staging_dir,
                f"{self._day_folder(staging_dir)}/{name}" if self._day_of else name,
            )
        return _scan(self._spark, self._schema, [self._root.child(batch_glob)])

    def _day_folder(self, staging_dir: str) -> str:
        staged_df = _scan(self._spark, self._schema, [self._root.child(staging_dir)])
        max_date = staged_df.agg(utc_date(F.max(self._day_of)).cast("string")).first()[
            0
        ]
        return _UP_TO_PREFIX + (max_date or "")


class KeyedFolder:
    """A :class:`~freightlake.sources.tables.KeyedTable` stored as Parquet, partitioned by day.

    :attr:`location` contains only the current rows, so any Parquet reader can use it. A merge scans
    just the key columns and rewrites only the files that contain an updated or deleted row.

    A failed write leaves the table unchanged, and an interrupted commit is completed on the next
    access. There is no snapshot isolation: a write invalidates any DataFrame read before it.
    Superseded files are archived under ``_replaced``, which is never read.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout = Layout()):
        self._spark = spark
        self._root = Folder(spark, path)
        self._layout = layout

    @property
    def location(self) -> str:
        return self._root.child(_DATA_DIR)

    def exists(self) -> bool:
        return self._marker() is not None

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        schema = self._schema()
        if days is None:
            return self._scan(schema, [_DATA_DIR])
        partitions = {f"{_DAY_PARTITION_COLUMN}={day}" for day in days}.intersection(
            self._root.names(f"{_DATA_DIR}/*")
        )
        return self._scan(
            schema, [f"{_DATA_DIR}/{name}" for name in sorted(partitions)]
        )

    def read_from(self, start_date: Column) -> DataFrame:
        """Return the rows on or after a constant date, pruning all other partitions."""
        schema = extend(self._schema(), **{_DAY_PARTITION_COLUMN: StringType()})
        partitioned_df = self._spark.read.schema(schema).parquet(self.location)
        return partitioned_df.where(
            col(_DAY_PARTITION_COLUMN).try_cast("date") >= start_date
        ).drop(_DAY_PARTITION_COLUMN)

    def replace(
        self, df: DataFrame, progress: str | None = None, by_day: bool = False
    ) -> None:
        staging_dir = self._root.draft_name()
        self._write(df, staging_dir, by_day)
        if self._layout.day_of and not self._root.last_name(
            f"{staging_dir}/{_DATA_DIR}/{_DAY_PARTITION_COLUMN}=*"
        ):
            # External readers need at least one file to infer the schema.
            df.limit(0).write.parquet(
                self._root.child(
                    f"{staging_dir}/{_DATA_DIR}/{_DAY_PARTITION_COLUMN}={_NULL_DAY_PARTITION}"
                )
            )
        self._publish(
            staging_dir, df.schema, progress, [_DATA_DIR] if self.exists() else []
        )

    def merge(
        self,
        df: DataFrame,
        remove: DataFrame | None = None,
        progress: str | None = None,
    ) -> int:
        if not self.exists():
            self.replace(df, progress)
            return self.read().count()
        schema = self._schema()
        staging_dir = self._root.draft_name()
        if _column_types(df.schema) != _column_types(schema):
            raise ValueError(f"the rows do not have the columns of {self._root.path}")
        self._write(df.select(*schema.names), staging_dir)
        changed_keys = self._scan(schema, [f"{staging_dir}/{_DATA_DIR}"]).select(
            *self._layout.keys
        )
        upsert_count = changed_keys.count()
        if remove is not None:
            changed_keys = changed_keys.unionByName(remove.select(*self._layout.keys))
        with scratch_scope():
            outdated_files = self._copy_without(changed_keys, upsert_count, staging_dir)
        self._publish(
            staging_dir,
            schema,
            progress or self.progress(),
            [*outdated_files, _MARKER_FILE],
        )
        return upsert_count

    def progress(self) -> str | None:
        marker = self._marker()
        return marker and marker["progress"]

    def _copy_without(
        self, changed_keys: DataFrame, upsert_count: int, staging_dir: str
    ) -> list[str]:
        """Stage the unchanged rows of files that contain a changed key, and return those files."""
        keys = list(self._layout.keys)
        timestamp_col = self._layout.day_of
        existing_df = self.read(
            collect_distinct_strings(changed_keys, utc_date(timestamp_col))
            if timestamp_col in keys
            else None
        )
        candidates = with_row_positions(existing_df, *keys)
        if upsert_count > _MAX_BROADCAST_KEYS or not fits_broadcast(changed_keys):
            candidates = apply_bloom_filter(candidates, changed_keys, keys)
            changed_keys = changed_keys.hint("merge")
        bitmaps = build_row_bitmaps(candidates.join(changed_keys, keys, "left_semi"))
        files = collect_distinct_strings(
            bitmaps, substring_index(FILE, "/", -3 if timestamp_col else -2)
        )
        if files:
            self._write(
                exclude_by_bitmaps(self._scan(existing_df.schema, files), bitmaps),
                staging_dir,
                by_day=True,
            )
        return files

    def _write(self, df: DataFrame, staging_dir: str, by_day: bool = False) -> None:
        """Append rows to staging. Unless ``by_day``, rebalance by day to avoid small files."""
        if timestamp_col := self._layout.day_of:
            day = coalesce(
                utc_date(timestamp_col).cast("string"), lit(_NULL_DAY_PARTITION)
            )
            dated_df = df.withColumn(_DAY_PARTITION_COLUMN, day)
            writer = (
                dated_df
                if by_day
                else dated_df.hint("rebalance", _DAY_PARTITION_COLUMN)
            ).write.partitionBy(_DAY_PARTITION_COLUMN)
        else:
            writer = df.write
        writer.mode("append").parquet(
            self._root.child(f"{staging_dir}/{_DATA_DIR}"), compression="zstd"
        )

    def _publish(
        self,
        staging_dir: str,
        schema: StructType,
        progress: str | None,
        outdated_paths: list[str],
    ) -> None:
        marker = {"columns": schema.jsonValue(), "progress": progress}
        self._root.write_text(f"{staging_dir}/{_MARKER_FILE}", json.dumps(marker))
        if not outdated_paths:
            self._root.rename(f"{staging_dir}/{_DATA_DIR}", _DATA_DIR)
            return
        self._root.write_text(
            f"{staging_dir}/{_OUTDATED_FILE}", json.dumps(outdated_paths)
        )
        self._root.rename(staging_dir, _READY)
        self._switch()

    def _switch(self) -> None:
        """Replace the outdated files with the staged ones. Every step is idempotent."""
        for name in json.loads(self._root.read_text(f"{_READY}/{_OUTDATED_FILE}")):
            if not self._root.exists(f"{_READY}/old/{name}"):
                self._root.rename(name, f"{_READY}/old/{name}")
        if self._root.exists(f"{_READY}/{_DATA_DIR}"):
            self._move_in(_DATA_DIR)
        self._root.set_aside(_READY)

    def _move_in(self, name: str) -> None:
        if not self._root.exists(name):
            self._root.rename(f"{_READY}/{name}", name)
            return
        for child in self._root.names(f"{_READY}/{name}/*"):
            self._move_in(f"{name}/{child}")

    def _marker(self) -> dict | None:
        if self._root.exists(_READY):
            self._switch()
        return (
            json.loads(self._root.read_text(_MARKER_FILE))
            if self._root.exists(_MARKER_FILE)
            else None
        )

    def _schema(self) -> StructType:
        marker = self._marker()
        if marker is None:
            raise FileNotFoundError(f"no table has been written to {self._root.path}")
        return StructType.fromJson(marker["columns"])

    def _scan(self, schema: StructType, names: list[str]) -> DataFrame:
        return _scan(self._spark, schema, [self._root.child(name) for name in names])


def _scan(spark: SparkSession, schema: StructType, paths: list[str]) -> DataFrame:
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
