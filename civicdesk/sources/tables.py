"""Plain Parquet tables with crash-safe full and partition overwrites.

Spark's built-in overwrite deletes first, so an interrupted job leaves nothing to read. Here Spark writes to a staging
directory, and only a completed write is renamed into place. Replaced data is left for a retention policy to clean up::

    <parent>/<table>/                    current data, readable by any Parquet reader
    <parent>/_history/<table>/pending/   a committed write being moved in; after a crash, the next writer completes it
    <parent>/_history/<table>/<time>/    data replaced by earlier writes

A table supports one writer at a time, and a DataFrame read before a write must not be used after it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import Any, NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from civicdesk.operators import skew
from civicdesk.session import create_literal_df
from civicdesk.sources.filesystem import Folder
from civicdesk.sources.scratch import materialize

DEFAULT_BUCKETS = 8
MAX_BUCKET_BYTES = 256 << 20

_BUCKET_COLUMN = "key_bucket"
# Stores the column order and writer progress. Parquet readers skip files whose names start with an underscore.
_METADATA_FILE = "_notes.json"


class WriterProgress(NamedTuple):
    """A named writer's position, committed with the data to make writes idempotent."""

    writer: str
    position: int


class Table:
    """A file-based table at ``location``, created on first write."""

    def __init__(
        self, spark: SparkSession, location: str, file_format: str = "parquet"
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.file_format = file_format
        parent, _, self._name = Folder(spark, location).location.rpartition("/")
        self._parent = Folder(spark, f"{parent}/")
        self._history = f"_history/{self._name}"
        self._pending = f"{self._history}/pending"

    def exists(self) -> bool:
        """Return whether the table has been written, by this or any other tool."""
        return bool(self.notes()) or any(
            name[0] not in "_." for name in self._parent.names(self._name)
        )

    def notes(self) -> dict[str, Any]:
        """Return the metadata of the last committed write, or an empty dict if another tool wrote the table."""
        for directory in (
            f"{self._pending}/whole",
            f"{self._pending}/part",
            self._name,
        ):
            if self._parent.exists(f"{directory}/{_METADATA_FILE}"):
                return json.loads(
                    self._parent.read_text(f"{directory}/{_METADATA_FILE}")
                )
        return {}

    def position(self, writer: str) -> int | None:
        """Return the last position committed by ``writer``."""
        return self.notes().get("positions", {}).get(writer)

    def read(self, or_empty: StructType | str | None = None) -> DataFrame:
        """Read the committed rows. A missing table raises an error, or is empty if ``or_empty`` gives a schema."""
        if metadata := self.notes():
            return self._scan(metadata).drop(_BUCKET_COLUMN)
        if self.exists():
            return self.spark.read.load(self.location, self.file_format)
        if or_empty is None:
            raise FileNotFoundError(f"no table at {self.location}")
        return create_literal_df(self.spark, [], or_empty)

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        progress: WriterProgress | None = None,
        **metadata: Any,
    ) -> Self:
        """Overwrite the table with ``rows``. Idempotent per ``progress``; omitting it resets all writer progress."""
        if unexpected := [
            name for name in self._parent.names(self._name) if not self._is_own(name)
        ]:
            raise ValueError(
                f"{self.location} is not a table: it holds {unexpected[0]}"
            )
        if (base_metadata := self._advanced(progress) if progress else {}) is not None:
            self._write(
                "whole",
                rows,
                {**base_metadata, **metadata, "partition_by": list(partition_by)},
            )
        return self

    def append(
        self,
        rows: DataFrame,
        progress: WriterProgress | None = None,
        partition_by: Sequence[str] = (),
    ) -> Self:
        """Append ``rows``. Idempotent per ``progress``."""
        return self._update(
            rows,
            partition_by,
            len(partition_by) + 1,
            progress,
            lambda stored_df: stored_df,
        )

    def replace_partitions(
        self,
        rows: DataFrame,
        partition_by: Sequence[str],
        progress: WriterProgress | None = None,
        **metadata: Any,
    ) -> Self:
        """Overwrite the partitions present in ``rows``, leaving other files untouched. Idempotent per ``progress``."""

        def exclude_replaced(stored_df: DataFrame) -> DataFrame:
            return stored_df.join(
                rows.select(*partition_by).distinct(), list(partition_by), "left_anti"
            )

        return self._update(
            rows,
            partition_by,
            len(partition_by),
            progress,
            exclude_replaced,
            **metadata,
        )

    def history(self) -> list[str]:
        """List directories of replaced data and incomplete writes, oldest first. A retention policy may delete them."""
        names = [
            name for name in self._parent.names(self._history) if name != "pending"
        ]
        return [f"{self._parent.location}/{self._history}/{name}" for name in names]

    def _is_own(self, name: str) -> bool:
        extensions = (
            ".parquet" if self.file_format == "parquet" else (".json", ".jsonl")
        )
        return (
            name.startswith(("_", ".", "part-"))
            or name.endswith(extensions)
            or "=" in name
        )

    def _advanced(self, progress: WriterProgress | None) -> dict[str, Any] | None:
        """Return the metadata updated with ``progress``, or ``None`` if that write is already committed."""
        self.recover()
        metadata = self.notes()
        if progress:
            if (
                metadata.setdefault("positions", {}).get(progress.writer, float("-inf"))
                >= progress.position
            ):
                return None
            metadata["positions"][progress.writer] = progress.position
        return metadata

    def _update(
        self,
        rows: DataFrame,
        partition_by: Sequence[str],
        depth: int,
        progress: WriterProgress | None,
        select_retained: Callable[[DataFrame], DataFrame],
        **extra_metadata: Any,
    ) -> Self:
        """Write ``rows`` and move the resulting files or partitions at ``depth`` into the table.

        If the schema or partitioning differs, rewrite the table, keeping the stored rows from ``select_retained``.
        """
        if (metadata := self._advanced(progress)) is None:
            return self
        metadata |= extra_metadata
        if (
            metadata.get("partition_by") == list(partition_by)
            and _parse_schema(metadata) == rows.schema.toNullable()
        ):
            self._write("part", rows, {**metadata, "depth": depth})
            return self
        merged_df = (
            rows.unionByName(select_retained(self.read())) if self.exists() else rows
        )
        return self.replace(merged_df, **metadata | {"partition_by": partition_by})

    def _write(
        self,
        kind: str,
        rows: DataFrame,
        metadata: dict[str, Any],
        emptied: Sequence[str] = (),
    ) -> None:
        staging_dir = self._new_folder()
        data_dir = f"{staging_dir}/{kind}"
        self.recover()
        location = f"{self._parent.location}/{data_dir}"
        rows.write.save(
            location, self.file_format, partitionBy=metadata["partition_by"] or None
        )
        if kind == "whole" and not self._entries(data_dir, 1):
            # An empty write creates no partitions, but readers still need one file to infer the schema.
            rows.limit(0).write.save(location, self.file_format, "append")
            metadata = {**metadata, "partition_by": []}
        for partition in emptied:
            self._parent.create_folder(f"{data_dir}/{partition}")
        self._parent.create_text(
            f"{data_dir}/{_METADATA_FILE}",
            json.dumps({**metadata, "schema": rows.schema.toNullable().json()}),
        )
        self._publish(staging_dir)

    def _new_folder(self) -> str:
        return f"{self._history}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"

    def _publish(self, staging_dir: str) -> None:
        self._parent.move(staging_dir, self._pending)
        self.recover()

    def recover(self) -> Self:
        """Move any pending write into place. Only the table's writer may call this. Safe to retry if interrupted."""
        if not self._parent.exists(self._pending):
            return self
        full_dir = f"{self._pending}/whole"
        partial_dir = f"{self._pending}/part"
        moves = [(full_dir, self._name)] if self._parent.exists(full_dir) else []
        if self._parent.exists(f"{partial_dir}/{_METADATA_FILE}"):
            entries = [
                *self._entries(partial_dir, self.notes()["depth"]),
                _METADATA_FILE,
            ]
            moves = [
                (f"{partial_dir}/{entry}", f"{self._name}/{entry}") for entry in entries
            ]
        for source, target in moves:
            if self._parent.exists(target):
                self._parent.move(target, f"{self._pending}/replaced/{target}")
            self._parent.move(source, target)
        self._parent.move(self._pending, self._new_folder())
        return self

    def _entries(self, directory: str, depth: int) -> list[str]:
        """List the relative paths of data files and partitions exactly ``depth`` levels below ``directory``."""
        names = [name for name in self._parent.names(directory) if name[0] not in "_."]
        if depth == 1:
            return names
        return [
            f"{name}/{child}"
            for name in names
            for child in self._entries(f"{directory}/{name}", depth - 1)
        ]

    def _scan(self, metadata: dict[str, Any]) -> DataFrame:
        """Read the table as if any write left pending by a crash had already been moved into place."""
        full_dir = f"{self._pending}/whole"
        partial_dir = f"{self._pending}/part"
        if self._parent.exists(full_dir):
            return self._load(metadata, full_dir, self._entries(full_dir, 1))
        if not self._parent.exists(f"{partial_dir}/{_METADATA_FILE}"):
            return self._load(metadata, self._name, [""])
        pending_entries = self._entries(partial_dir, metadata["depth"])
        live_entries = sorted(
            set(self._entries(self._name, metadata["depth"])) - set(pending_entries)
        )
        return self._load(metadata, self._name, live_entries).union(
            self._load(metadata, partial_dir, pending_entries)
        )

    def _load(
        self, metadata: dict[str, Any], directory: str, entries: Sequence[str]
    ) -> DataFrame:
        schema = _parse_schema(metadata)
        base = f"{self._parent.location}/{directory}"
        if not entries:
            return create_literal_df(self.spark, [], schema)
        df = self.spark.read.load(
            [f"{base}/{entry}" for entry in entries],
            self.file_format,
            schema,
            basePath=base,
        )
        return df.selectExpr(*(f"`{name}`" for name in schema.names))


class KeyedTable(Table):
    """A table hash-partitioned by a non-null ``key``, so that a batch reads and rewrites only the affected buckets.

    When the buckets exceed ``MAX_BUCKET_BYTES``, the table is rewritten with at least twice as many.
    """

    def __init__(self, spark: SparkSession, location: str, key: Sequence[str]):
        super().__init__(spark, location)
        self.key = list(key)

    def reset(
        self, rows: DataFrame, n_buckets: int = DEFAULT_BUCKETS, **metadata: Any
    ) -> Self:
        """Overwrite the table with ``rows``, hash-partitioned into ``n_buckets`` buckets."""
        bucketed_df = rows.withColumn(
            _BUCKET_COLUMN, self._bucket(n_buckets)
        ).repartitionById(n_buckets, _BUCKET_COLUMN)
        return self.replace(
            bucketed_df,
            **metadata | {"partition_by": [_BUCKET_COLUMN], "n_buckets": n_buckets},
        )

    def lookup(self, keys_df: DataFrame, or_empty: StructType | str) -> DataFrame:
        """Return the stored rows matching the materialized ``keys_df``. Only the table's writer may call this."""
        metadata = self._advanced(None)
        _, stored_df, join_keys_df = self._touched(metadata, keys_df, or_empty)
        return (
            stored_df.join(join_keys_df, self.key, "left_semi")
            .select(*stored_df.columns)
            .drop(_BUCKET_COLUMN)
        )

    def upsert(
        self,
        rows: DataFrame,
        remove_if: Column | None = None,
        progress: WriterProgress | None = None,
    ) -> Self:
        """Upsert ``rows`` by key. Rows matching ``remove_if`` are treated as deletes."""
        if (metadata := self._advanced(progress)) is None:
            return self
        rows = materialize(rows)
        buckets, stored_df, join_keys_df = self._touched(metadata, rows, rows.schema)
        retained_df = stored_df.join(join_keys_df, self.key, "left_anti")
        upserts_df = (
            rows if remove_if is None else rows.filter(~remove_if.eqNullSafe(True))
        )
        if buckets is None:
            n_bytes = self._parent.n_bytes(self._name) if self.exists() else 0
            metadata["n_buckets"] = max(
                metadata.get("n_buckets", DEFAULT_BUCKETS),
                2 * n_bytes // MAX_BUCKET_BYTES,
            )
            return self.reset(upserts_df.unionByName(retained_df), **metadata)
        if buckets or progress:
            upserts_df = upserts_df.withColumn(
                _BUCKET_COLUMN, self._bucket(metadata["n_buckets"])
            )
            merged_df = upserts_df.unionByName(retained_df).hint(
                "rebalance", _BUCKET_COLUMN
            )
            n_bytes = sum(
                self._parent.n_bytes(f"{self._name}/{b}")
                for b in buckets
                if self._holds(b)
            )
            metadata["overfull"] = n_bytes > MAX_BUCKET_BYTES * len(buckets)
            self._write("part", merged_df, {**metadata, "depth": 1}, emptied=buckets)
        return self

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(xxhash64(*self.key), lit(n_buckets)).cast("int")

    def _holds(self, bucket: str) -> bool:
        return self._parent.exists(f"{self._name}/{bucket}")

    def _touched(
        self, metadata: dict[str, Any], keys_df: DataFrame, or_empty: StructType | str
    ) -> tuple[list[str] | None, DataFrame, DataFrame]:
        """Return the buckets affected by ``keys_df``, their stored rows, and the keys prepared for a size-aware join.

        The bucket list is ``None`` if the table needs rebucketing.
        """
        keys_df = keys_df.select(*self.key)
        if metadata.get("partition_by") != [_BUCKET_COLUMN] or metadata.pop(
            "overfull", False
        ):
            return (
                None,
                self.read(or_empty),
                skew.prepare_join_keys(keys_df) if self.exists() else keys_df,
            )
        bucket_ids, n_bytes = keys_df.agg(
            collect_set(self._bucket(metadata["n_buckets"])), skew.json_bytes()
        ).first()
        buckets = [f"{_BUCKET_COLUMN}={bucket_id}" for bucket_id in bucket_ids]
        return (
            buckets,
            self._load(metadata, self._name, list(filter(self._holds, buckets))),
            skew.prepare_join_keys(keys_df, n_bytes),
        )


def _parse_schema(metadata: dict[str, Any]) -> StructType:
    return StructType.fromJson(json.loads(metadata["schema"]))
