"""A merge-on-read Parquet table that supports upserts without a table format library on the classpath."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    first,
    lit,
    max_by,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from stayfill.runtime import (
    MAX_BROADCAST_ROWS,
    bind_to_session,
    run_concurrently,
    clone_session,
)
from stayfill.sources.buckets import bucketed_table
from stayfill.sources.folders import Folder

# Each additional part slows down reads, so the newest parts are compacted once this limit is exceeded.
MAX_PARTS = 10
# A single task processes each bucket through all steps of a merge. Tables that need few buckets are not bucketed.
ROWS_PER_BUCKET = 250_000
MIN_BUCKETS = 8
# The name of a bucketed part ends with this marker followed by its bucket count.
_BUCKET_COUNT_MARKER = "-buckets-"


class MergedTable:
    """A table with a unique key, where each merge appends one part containing only the changed rows.

    Reads return the latest row for each key. A merge finishes by writing a commit file that lists the active parts, so
    an interrupted job leaves the table unchanged and readers never see a partial merge. Concurrent writers are not
    supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        group: Sequence[str] = (),
        room_for: int = 0,
    ) -> None:
        """Open the table at ``path``. The ``key`` columns must not be null.

        Rows are shuffled by ``group``, a subset of the key with few rows per value, so related rows compress together.
        If ``room_for`` (the expected number of additional rows) is set, a large table is also bucketed by ``group``,
        so that a merge shuffles only the incoming batch.
        """
        self._spark = spark
        self._data = Folder(spark, f"{path}/data")
        self._commits = Folder(spark, f"{path}/commits")
        self._key = list(key)
        self._group = list(group or key)
        self._columns = StructType.fromDDL(schema).names
        self._part_schema = f"{schema}, _version BIGINT, _deleted BOOLEAN"
        self._written: dict[str, Folder] = {}
        self._buckets = self._bucket_count(room_for) if room_for else 0
        if self._buckets:
            self._spark = clone_session(spark, _build_bucket_conf(self._buckets))

    def read(self) -> DataFrame:
        """Return a snapshot as of the latest commit. Later merges do not affect the returned DataFrame."""
        return self._current(lambda df: df)

    def aligned(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the table's buckets, if any. Rows read from those buckets are not shuffled."""
        return df.repartition(self._buckets, *self._group) if self._buckets else df

    def last_batch(self) -> int | None:
        """Return the highest ``batch_id`` merged so far."""
        return self._latest_commit()["batch_id"]

    def merge(
        self,
        batch: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
        by: Sequence[str] | None = None,
    ) -> None:
        """Replace the rows that match the batch on ``by`` (default: the full key) with ``combine(matched, batch)``.

        The batch is evaluated several times, so it should be materialized or cheap to recompute. If ``combine`` is not
        idempotent, pass increasing batch IDs so that already merged batches are skipped.
        """
        last_batch_id = self.last_batch()
        if batch_id is None or last_batch_id is None or batch_id > last_batch_id:
            matched = self._rows_like(batch.select(*(by or self._key)))
            self.replace(matched, combine(matched, batch), batch_id)

    def merge_onward(
        self, batch: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Replace all rows on or after the batch's earliest date with ``combine(those rows, batch)``.

        The first key column must be the date. Use this for batches that update most of those rows: the range is fully
        rewritten, so later merges and reads do not have to deduplicate row versions. Earlier rows are moved to a sealed
        part that later merges skip, unless a batch overlaps its date range.
        """
        day = unix_date(self._key[0])
        (min_day,) = batch.agg(F.min(day)).first()
        if min_day is None:
            return
        commit = self._latest_commit()
        version = commit["version"] + 1
        end_days = {
            name: end_day
            for name, end_day in commit.get("ends", {}).items()
            if end_day <= min_day
        }
        scanned = self._scan([name for name in commit["parts"] if name not in end_days])
        df = self._standing(scanned, commit)
        metadata = lit(version).cast("long").alias("_version"), lit(False).alias(
            "_deleted"
        )
        history = (
            df.filter(day < min_day).hint("rebalance").select(*self._columns, *metadata)
        )
        merged = combine(
            self.aligned(df.filter(day >= min_day)), self.aligned(batch)
        ).select(*self._columns, *metadata)
        sealed, unsealed = run_concurrently(
            self._spark,
            partial(self._write, history, version, in_buckets=False),
            partial(self._write, merged, version),
        )
        parts = {name: commit["parts"][name] for name in end_days} | sealed | unsealed
        self._publish(
            commit
            | {
                "version": version,
                "parts": parts,
                "ends": end_days | dict.fromkeys(sealed, min_day),
            }
        )

    def replace(
        self, old: DataFrame, new: DataFrame, batch_id: int | None = None
    ) -> None:
        """Replace the existing rows ``old`` with ``new``. Unchanged rows are not rewritten."""
        commit = self._latest_commit()
        version = commit["version"] + 1
        changes = (
            self._changes(old, new)
            if commit["parts"]
            else new.withColumn("_deleted", lit(False))
        )
        changes = changes.select(
            *self._columns, lit(version).cast("long").alias("_version"), "_deleted"
        )
        parts = commit["parts"] | self._write(changes, version)
        if len(parts) > MAX_PARTS:
            parts = self._fold(parts, version)
        last_batch_id = commit["batch_id"] if batch_id is None else batch_id
        self._publish({"version": version, "batch_id": last_batch_id, "parts": parts})

    def expire(self, kept_versions: int = 2 * MAX_PARTS) -> None:
        """Delete parts written by this instance that are not referenced by the last ``kept_versions`` versions.

        Parts from earlier runs are never deleted. Those not referenced by the latest commit can be cleaned up by a
        storage retention policy.
        """
        cutoff = max(self._latest_commit()["version"] - kept_versions + 1, 0)
        # Once a version drops a part, no later version references it.
        retained = self._commit(cutoff)["parts"]
        for name in [
            name
            for name in self._written
            if name not in retained and int(name.partition("-")[0]) <= cutoff
        ]:
            self._written.pop(name).remove_own()

    def _bucket_count(self, additional_rows: int) -> int:
        """Choose the bucket count. It grows only by doubling, as parts with mismatched counts require a shuffle."""
        commit = self._latest_commit()
        parts = [name for name in commit["parts"] if name not in commit.get("ends", {})]
        row_count = additional_rows + (self._plain_scan(parts).count() if parts else 0)
        num_buckets = max(
            [
                2 ** (row_count // ROWS_PER_BUCKET).bit_length(),
                *map(_parse_bucket_count, parts),
            ]
        )
        return num_buckets if num_buckets >= MIN_BUCKETS else 0

    def _publish(self, commit: dict) -> None:
        self._commits.create_text(
            _format_commit_name(commit["version"]), json.dumps(commit, indent=2)
        )

    def _commit(self, version: int) -> dict:
        if version == 0:
            return {"version": 0, "batch_id": None, "parts": {}}
        return json.loads(self._commits.read_text(_format_commit_name(version)))

    def _latest_commit(self) -> dict:
        """Find the latest commit by binary search. Versions are contiguous, so no directory listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._commits.has(_format_commit_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return self._commit(
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def _changes(self, old: DataFrame, new: DataFrame) -> DataFrame:
        """Return inserted and updated rows, plus ``_deleted`` tombstones for keys that are missing from ``new``."""
        is_new = col("_is_new")
        value_columns = [name for name in self._columns if name not in self._key]

        def aggregate_side(condition: Column) -> Column:
            values = (
                first(when(condition, col(name)), ignorenulls=True).alias(name)
                for name in value_columns
            )
            return struct(bool_or(condition).alias("_exists"), *values)

        return (
            old.select(*self._columns, lit(False).alias("_is_new"))
            .union(new.select(*self._columns, lit(True)))
            .repartition(*self._group)
            .groupBy(*self._key)
            .agg(
                aggregate_side(~is_new).alias("old"),
                aggregate_side(is_new).alias("new"),
            )
            .filter(~col("old").eqNullSafe(col("new")))
            .select(
                *self._key,
                *(f"new.{name}" for name in value_columns),
                (~col("new._exists")).alias("_deleted"),
            )
        )

    def _rows_like(self, keys: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys``. A range filter on its first column is pushed down to the scan."""
        column = keys.columns[0]
        count, *bounds = keys.agg(
            F.count("*"), F.min(column).cast("string"), F.max(column).cast("string")
        ).first()
        in_range = col(column).between(
            *(lit(bound).cast(keys.schema[0].dataType) for bound in bounds)
        )
        lookup_keys = (
            keys.hint("broadcast") if count <= MAX_BROADCAST_ROWS else keys.distinct()
        )
        return self._current(
            lambda df: df.filter(in_range).join(lookup_keys, keys.columns, "left_semi")
        )

    def _current(self, filter_keys: Callable[[DataFrame], DataFrame]) -> DataFrame:
        commit = self._latest_commit()
        return self._standing(filter_keys(self._scan(commit["parts"])), commit)

    def _standing(self, df: DataFrame, commit: dict) -> DataFrame:
        """Drop superseded rows and tombstones. If the commit has ``ends``, its parts have disjoint keys."""
        needs_dedup = len(commit["parts"]) > 1 and "ends" not in commit
        return (
            (self._newest(df) if needs_dedup else df)
            .filter(~col("_deleted"))
            .select(*self._columns)
        )

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        if not self._buckets or set(map(_parse_bucket_count, parts)) != {self._buckets}:
            return self._plain_scan(parts)
        parts_glob = self._data / ("{" + ",".join(parts) + "}")
        with bucketed_table(
            parts_glob, self._part_schema, self._group, self._buckets
        ) as table:
            df = self._spark.table(table)
        # A union preserves its inputs' partitioning only if their columns have no table qualifier.
        return df.toDF(*df.columns)

    def _plain_scan(self, parts: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(self._part_schema).parquet(
            *(f"{self._data.path}/{name}" for name in parts)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        """Return the latest row for each key. Keys are unique within a part, so map-side aggregation would not help."""
        latest_values = (
            max_by(name, "_version").alias(name) for name in df.drop(*self._key).columns
        )
        return df.repartition(*self._group).groupBy(*self._key).agg(*latest_values)

    def _fold(self, parts: dict[str, int], version: int) -> dict[str, int]:
        """Compact from the oldest part no larger than all newer parts combined, to limit write amplification."""
        names, sizes = list(parts), list(parts.values())
        start = next(
            (i for i in range(len(sizes) - 2) if sizes[i] <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        df = self._newest(self._scan(names[start:]))
        if start == 0:
            df = df.filter(~col("_deleted"))
        return {name: parts[name] for name in names[:start]} | self._write(
            df.sort(*self._key), version
        )

    def _write(
        self, df: DataFrame, version: int, in_buckets: bool = True
    ) -> dict[str, int]:
        """Write a new part and return a mapping of its name to its size in bytes."""
        num_buckets = self._buckets if in_buckets else 0
        name = f"{version:012d}-{uuid.uuid4().hex}" + (
            f"{_BUCKET_COUNT_MARKER}{num_buckets}" if num_buckets else ""
        )
        self._written[name] = part = self._data.make_own(name)
        if num_buckets:
            with bucketed_table(
                part, self._part_schema, self._group, num_buckets
            ) as table:
                bind_to_session(self.aligned(df), self._spark).write.insertInto(table)
        else:
            df.write.parquet(part.path, mode="append")
        return {name: part.size()}


def _parse_bucket_count(part: str) -> int:
    return int(part.partition(_BUCKET_COUNT_MARKER)[2] or 0)


def _build_bucket_conf(num_buckets: int) -> dict[str, str]:
    """Match shuffle partitions to buckets, so Spark skips redundant shuffles and a task writes one bucket, unsorted."""
    return {
        "spark.sql.shuffle.partitions": str(num_buckets),
        "spark.sql.maxConcurrentOutputFileWriters": "2",
    }


def _format_commit_name(version: int) -> str:
    return f"{version:012d}.json"
