"""Parquet tables with atomic writes that are safe to interrupt and retry.

Plain Parquet cannot overwrite its own input, and an interrupted append leaves partial data. Tables are therefore
partitioned by `write_number` first: each write creates a new partition, and only then does a small commit
file record which write numbers are active. Reads filter on partition columns, so normal partition pruning applies.
Each table supports a single writer at a time and any number of readers.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace
from itertools import count
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from ingot.schemas import TableSpec
from ingot.sources.storage import Storage

_WRITE_NUMBER_COLUMN = "write_number"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Enough hash buckets to make collisions between partitions rare, regardless of the session's shuffle partition count.
_WRITE_BUCKETS = 512
# Parquet's default dictionary page overflows at 15,000 product codes, after which it falls back to plain encoding.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.dictionary.page.size": 64 << 20}


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's columns or types do not match the target table's schema."""


class Cursor(NamedTuple):
    """The consumed offset or content fingerprint of a named source.

    It is committed together with the data, which makes writes idempotent.
    """

    source: str
    position: int | str


@dataclass(frozen=True)
class _Commit:
    """A table snapshot. Each partition spans its `first_writes` entry to `last_write`, excluding `stopped` writes."""

    number: int = 0
    last_write: int = 0
    last_overwrite: int = 0
    first_writes: dict[str, int] = field(default_factory=dict)
    stopped: list[int] = field(default_factory=list)
    adopted: str | None = None
    cursors: dict[str, int | str] = field(default_factory=dict)

    def only(self, partitions: Collection[str] | None, after: int = 0) -> _Commit:
        """Return the snapshot restricted to `partitions` and to write numbers greater than `after`."""
        selected = (
            self.first_writes.keys()
            if partitions is None
            else self.first_writes.keys() & partitions
        )
        first_writes = {
            name: max(self.first_writes[name], after + 1)
            for name in selected
            if after < self.last_write
        }
        return replace(
            self, first_writes=first_writes, adopted=None if after else self.adopted
        )


def _commit_file(commit_number: int) -> str:
    return f"commits/{commit_number:012d}.json"


class Table:
    """A table with a declared schema. It reads as empty until the first write."""

    def __init__(self, spark: SparkSession, name: str, path: str, spec: TableSpec):
        self.spark = spark
        self.name = name
        self.schema = StructType.fromDDL(spec.columns)
        self.partition_by = spec.partition_by
        self._storage = Storage(spark, path)
        self._data = f"{self._storage.absolute()}/data"
        self._partition = (
            f"coalesce(string({self.partition_by}), '{_NULL_PARTITION}')"
            if self.partition_by
            else "''"
        )

    @property
    def version(self) -> int:
        """The latest committed write number, or 0 if there is none."""
        return self._last_commit().last_write

    @property
    def last_overwrite(self) -> int:
        """The latest write that may have removed rows; all later writes were append-only."""
        return self._last_commit().last_overwrite

    def position(self, source: str) -> int | str:
        """Return the last committed cursor position for `source`, or 0 if there is none."""
        return self._last_commit().cursors.get(source, 0)

    def includes(self, cursor: Cursor) -> bool:
        """Return whether the input identified by `cursor` has already been committed."""
        committed = self.position(cursor.source)
        return (
            committed == cursor.position
            if isinstance(cursor.position, str)
            else committed >= cursor.position
        )

    def is_empty(self) -> bool:
        """Return whether the table has no active data files, which guarantees it has no rows."""
        commit = self._last_commit()
        return not (commit.first_writes or commit.adopted)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame.

        With `partitions`, return exactly the rows that overwriting those partitions would replace. This
        includes all adopted (external) rows, which the overwrite then rewrites into partitions.
        """
        return self._scan(self._last_commit().only(partitions))

    def pending_for(
        self, consumer: Table, partition: str | None = None
    ) -> tuple[DataFrame, Cursor]:
        """Return the rows `consumer` has not yet processed, and the cursor to pass when writing them to it."""
        commit = self._last_commit()
        pending = commit.only(
            None if partition is None else [partition],
            after=consumer.position(self.name),
        )
        return self._scan(pending), Cursor(self.name, commit.last_write)

    def partition_name(self) -> Column:
        """Return a column expression for each row's partition name."""
        return expr(self._partition)

    def partitions_of(self, df: DataFrame) -> list[str] | None:
        """Return the distinct partition names in `df`, or None (the whole table) if the table is unpartitioned."""
        if self.partition_by is None:
            return None
        return [row[0] for row in df.select(self.partition_name()).distinct().collect()]

    def append(
        self,
        df: DataFrame,
        cursor: Cursor | None = None,
        partition: str | None = None,
        arranged: bool = False,
    ) -> None:
        """Append rows. If they all belong to one partition, pass it as `partition` to avoid a shuffle.

        Setting `arranged` also skips the shuffle; use it when each task already holds rows for only a few partitions.
        """
        self._store(df, cursor, (), partition, arranged=arranged)

    def overwrite(
        self,
        df: DataFrame,
        cursor: Cursor | None = None,
        partitions: Collection[str] | None = None,
        arranged: bool = False,
    ) -> None:
        """Replace the rows returned by `read(partitions)` with `df`, which may be derived from them."""
        self._store(df, cursor, partitions, overwrites=True, arranged=arranged)

    def overwrite_partition(
        self, df: DataFrame, partition: str, cursor: Cursor | None = None
    ) -> None:
        """Overwrite a single partition. All rows in `df` must belong to it."""
        if self._last_commit().adopted:
            raise ValueError(f"{self.name} is not laid out by partition")
        self._store(df, cursor, [partition], partition, overwrites=True)

    def clear(self, cursor: Cursor | None = None) -> None:
        """Truncate the table."""
        self._store(None, cursor, None, overwrites=True)

    def adopt(self, path: str) -> None:
        """Initialize an unwritten table by referencing external Parquet data in place. The data must not change."""
        if self.version == 0:
            self._commit(
                _Commit(
                    1,
                    last_write=1,
                    last_overwrite=1,
                    adopted=Storage(self.spark, path).absolute(),
                )
            )

    def publish(self) -> None:
        """Register a SQL view under the table's name. Every subsequent write refreshes the view."""
        commit = self._last_commit()
        scans = [f"parquet.`{commit.adopted}`"] if commit.adopted else []
        scans += (
            [f"parquet.`{self._data}` WHERE {self._condition(commit)}"]
            if commit.first_writes
            else []
        )
        query = (
            " UNION ALL ".join(f"SELECT {self._typed()} FROM {scan}" for scan in scans)
            or self._no_rows()
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} COMMENT '{self._comment()}' AS {query}"
        )

    def _comment(self) -> str:
        return quote(self._data, safe=":/")

    def _keep_published(self) -> None:
        catalog = self.spark.catalog
        if (
            catalog.tableExists(self.name)
            and catalog.getTable(self.name).description == self._comment()
        ):
            self.publish()

    def _typed(self, value: str | None = None) -> str:
        casts = (
            f"CAST({value or col.name} AS {col.dataType.simpleString()}) AS {col.name}"
            for col in self.schema
        )
        return ", ".join(casts)

    def _no_rows(self) -> str:
        return f"SELECT {self._typed('NULL')} WHERE false"

    def _condition(self, commit: _Commit) -> str:
        map_entries = ", ".join(
            f"'{name}', {first_write}"
            for name, first_write in sorted(commit.first_writes.items())
        )
        range_filter = f"{_WRITE_NUMBER_COLUMN} BETWEEN map({map_entries})[{self._partition}] AND {commit.last_write}"
        return " AND ".join(
            [
                range_filter,
                *(f"{_WRITE_NUMBER_COLUMN} != {number}" for number in commit.stopped),
            ]
        )

    def _scan(self, commit: _Commit) -> DataFrame:
        external_df = commit.adopted and self.spark.read.schema(self.schema).parquet(
            commit.adopted
        )
        if not commit.first_writes:
            return external_df or self.spark.sql(self._no_rows())
        write_numbers = set(
            range(min(commit.first_writes.values()), commit.last_write + 1)
        ).difference(commit.stopped)
        reader = self.spark.read.schema(
            StructType(list(self.schema)).add(_WRITE_NUMBER_COLUMN, "integer")
        )
        managed_df = reader.option("basePath", self._data).parquet(
            *(
                f"{self._data}/{_WRITE_NUMBER_COLUMN}={number}"
                for number in write_numbers
            )
        )
        managed_df = managed_df.filter(self._condition(commit)).selectExpr(
            *self.schema.names
        )
        return external_df.union(managed_df) if external_df else managed_df

    def _store(
        self,
        df: DataFrame | None,
        cursor: Cursor | None,
        replaced_partitions: Collection[str] | None,
        partition: str | None = None,
        overwrites: bool = False,
        arranged: bool = False,
    ) -> None:
        if cursor and self.includes(cursor):
            # The run that committed these rows may have been interrupted before refreshing the view.
            self._keep_published()
            return
        last_commit = self._last_commit()
        write_number = next(
            number
            for number in count(last_commit.last_write + 1)
            if not self._storage.exists(f"data/{_WRITE_NUMBER_COLUMN}={number}")
        )
        written_partitions = (
            [] if df is None else self._write(df, write_number, partition, arranged)
        )
        retained_partitions = {
            name: first_write
            for name, first_write in last_commit.first_writes.items()
            if not (replaced_partitions is None or name in replaced_partitions)
        }
        self._commit(
            _Commit(
                number=last_commit.number + 1,
                last_write=write_number,
                last_overwrite=(
                    write_number if overwrites else last_commit.last_overwrite
                ),
                first_writes=dict.fromkeys(written_partitions, write_number)
                | retained_partitions,
                stopped=(
                    [
                        *last_commit.stopped,
                        *range(last_commit.last_write + 1, write_number),
                    ]
                    if retained_partitions
                    else []
                ),
                adopted=None if overwrites else last_commit.adopted,
                cursors=last_commit.cursors | dict([cursor] if cursor else []),
            )
        )

    def _write(
        self, df: DataFrame, write_number: int, partition: str | None, arranged: bool
    ) -> list[str]:
        """Write `df` to the folder for `write_number` and return the names of the partitions written."""
        expected_dtypes = [
            (col.name, col.dataType.simpleString()) for col in self.schema
        ]
        if sorted(df.dtypes) != sorted(expected_dtypes):
            raise SchemaMismatchError(
                f"{self.name} has the columns {expected_dtypes}, not {df.dtypes}"
            )
        df = df.selectExpr(*self.schema.names)
        folder = f"{_WRITE_NUMBER_COLUMN}={write_number}"
        if self.partition_by is None:
            df.write.options(**_PARQUET_OPTIONS).parquet(f"{self._data}/{folder}")
            return [""]
        if partition is not None:
            writer = df.drop(self.partition_by).write.options(**_PARQUET_OPTIONS)
            writer.parquet(f"{self._data}/{folder}/{self.partition_by}={partition}")
            return [partition]
        # Rebalancing produces one file per small partition and splits large partitions across tasks.
        balanced_df = (
            df if arranged else df.hint("rebalance", _WRITE_BUCKETS, self.partition_by)
        )
        balanced_df.write.options(**_PARQUET_OPTIONS).partitionBy(
            self.partition_by
        ).parquet(f"{self._data}/{folder}")
        return [
            name.partition("=")[2]
            for name in self._storage.names(f"data/{folder}")
            if "=" in name
        ]

    def _last_commit(self) -> _Commit:
        """Find the latest commit by binary search, because streaming produces too many commit files to list."""

        def is_missing(commit_number: int) -> bool:
            return not self._storage.exists(_commit_file(commit_number))

        upper_bound = next(1 << power for power in count() if is_missing(1 << power))
        commit_number = bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )
        return (
            _Commit(**json.loads(self._storage.read_text(_commit_file(commit_number))))
            if commit_number
            else _Commit()
        )

    def _commit(self, commit: _Commit) -> None:
        self._storage.create_text(
            _commit_file(commit.number), json.dumps(asdict(commit))
        )
        self._keep_published()
