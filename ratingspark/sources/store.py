"""Parquet storage for job output, with atomic multi-table commits.

Every write goes to a new subdirectory, called a part. A numbered JSON manifest, written last, lists
the parts of each table, so a job that fails midway leaves the previous tables intact::

    <folder>/<table>/<commit>-<attempt>/part-*.parquet
    <folder>/_commits/<commit>.json

Only one job may write to a directory at a time. Superseded parts are retained, because a reader may
still be scanning them, unless the job that wrote them calls ``expire``.
"""

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, pmod, xxhash64
from pyspark.sql.types import StructType

from ratingspark.cluster import fits_broadcast, new_scratch_path, run_concurrently
from ratingspark.sources.folders import Location

logger = logging.getLogger(__name__)

# Small parts are compacted once appends or upserts have left a table with this many parts.
MAX_PARTS = 16
# Target rows per bucket for parts bucketed by key, subject to MAX_BUCKETS.
ROWS_PER_BUCKET = 10_000
MAX_BUCKETS = 1 << 14
# Number of recent commits that ``expire`` retains for readers.
MAX_RETAINED_COMMITS = 10


@dataclass(frozen=True)
class Replace:
    """Rows that overwrite a whole table. Passing a plain DataFrame is equivalent.

    ``compression`` overrides the session's Parquet codec.
    """

    rows: DataFrame
    partition_by: str | None = None
    compression: str | None = None


@dataclass(frozen=True)
class Append:
    """Rows to append to a table."""

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Rows to upsert into a table. Both the input and the table have one row per key.

    ``merge`` maps each non-key column to an order-independent SQL aggregate, such as
    ``max(rating)``. Changes are stored as deltas and merged on read until they are compacted, so a
    small batch needs only a small write regardless of table size.

    With ``by_key``, rows are hash-bucketed by their first key column, so key lookups scan few
    files. This counts the rows before writing them, so pass a materialised table.
    """

    rows: DataFrame
    keys: Sequence[str]
    merge: Mapping[str, str]
    by_key: bool = False


Change = DataFrame | Replace | Append | Upsert


class Store:
    """The tables in a directory as of the last commit. Defaults to a new shared directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path or new_scratch_path(spark, "output")).rstrip("/")
        self._commits = Location(spark, self.path) / "_commits"
        self._manifest = {"commit": 0, "tables": {}, "labels": [], "notes": {}}
        # Maps each part and manifest written by this instance to the last commit that uses it.
        self._written: dict[str, int] = {}
        if path and (latest := self._commits.last_name("*.json")):
            self._manifest = json.loads((self._commits / latest).read_text())

    def __contains__(self, table: str) -> bool:
        return table in self._manifest["tables"]

    @property
    def notes(self) -> Mapping[str, Any]:
        """Metadata committed with the tables, such as the last completed epoch."""
        return self._manifest["notes"]

    def has_applied(self, label: str) -> bool:
        """Return whether a commit with this label has already completed."""
        return label in self._manifest["labels"]

    def child(self, name: str) -> "Store":
        """Return an independent store in a subdirectory."""
        return Store(self.spark, f"{self.path}/{name}")

    def read(
        self, table: str, matching: DataFrame | None = None, shuffle: bool = True
    ) -> DataFrame:
        """Read a table's current rows, optionally filtered to the keys in ``matching``.

        Callers that group by key themselves can disable ``shuffle``. An upserted key then appears
        once per part that contains it, and other keys in the same files are only filtered out if
        ``matching`` is small enough to broadcast.
        """
        if table not in self:
            raise KeyError(f"No table {table!r} has been committed in {self.path}")
        entry = self._manifest["tables"][table]
        rows = self._scan(entry, entry["parts"], _get_buckets_to_read(entry, matching))
        if matching is not None and (shuffle or fits_broadcast(matching)):
            rows = rows.join(matching, matching.columns, "left_semi").select(
                *rows.columns
            )
        needs_merge = shuffle and "merge" in entry and len(entry["parts"]) > 1
        return _merge_by_key(rows, entry) if needs_merge else rows

    def holds(self, rows: DataFrame) -> bool:
        """Return whether ``rows`` is a plain scan or column projection of a table in this store."""
        tables = [self.read(table) for table in self._manifest["tables"]]
        return any(
            rows.sameSemantics(table) or rows.sameSemantics(table.select(*rows.columns))
            for table in tables
            if set(rows.columns) <= set(table.columns)
        )

    def publish(self, table: str, change: Change) -> DataFrame:
        """Commit one table and read it back."""
        self.commit({table: change})
        return self.read(table)

    def commit(
        self,
        changes: Mapping[str, Change],
        label: str | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Apply all changes atomically, leaving other tables unchanged."""
        version = self._manifest["commit"] + 1
        attempt = f"{version:08d}-{uuid.uuid4().hex[:8]}"
        writes = [
            partial(self._write, table, change, attempt)
            for table, change in changes.items()
        ]
        new_entries = dict(zip(changes, run_concurrently(self.spark, *writes)))
        manifest = {
            "commit": version,
            "tables": self._manifest["tables"] | new_entries,
            "labels": self._manifest["labels"] + ([label] if label else []),
            "notes": self._manifest["notes"] | dict(notes or {}),
        }
        self._commits.publish_text(f"{version:08d}.json", json.dumps(manifest))
        self._manifest = manifest
        live_paths = {
            part["folder"]
            for entry in manifest["tables"].values()
            for part in entry["parts"]
        }
        new_paths = [
            f"_commits/{version:08d}.json",
            *(f"{table}/{attempt}" for table in changes),
        ]
        self._written |= dict.fromkeys(
            [*new_paths, *live_paths.intersection(self._written)], version
        )
        logger.info("Commit %d in %s wrote %s", version, self.path, sorted(new_entries))

    def expire(self) -> None:
        """Delete files this instance wrote that no recent commit uses. Streams must call this."""
        for relative_path, last_used_version in list(self._written.items()):
            if last_used_version <= self._manifest["commit"] - MAX_RETAINED_COMMITS:
                expired = Location(self.spark, self.path) / relative_path
                expired.discard_on_exit()
                expired.discard_now()
                del self._written[relative_path]

    def _scan(
        self, entry: dict, parts: Sequence[dict], buckets: set[int] | None = None
    ) -> DataFrame:
        """Read the given parts. If ``buckets`` is set, prune files outside those buckets."""
        schema = StructType.fromJson(entry["schema"])
        paths = []
        for part in parts:
            part_dir = Location(self.spark, self.path) / part["folder"]
            n_buckets = part.get("buckets", 1)
            bucket_ids = {bucket % n_buckets for bucket in buckets or ()}
            if buckets is None or len(bucket_ids) == n_buckets or not part_dir.exists():
                paths.append(part_dir.path)
            else:
                bucket_dirs = (
                    part_dir / f"bucket={bucket}" for bucket in sorted(bucket_ids)
                )
                paths += [
                    bucket_dir.path for bucket_dir in bucket_dirs if bucket_dir.exists()
                ]
        reader = self.spark.read.schema(schema).option(
            "recursiveFileLookup", "merge" in entry
        )
        return reader.parquet(*paths).select(*schema.names)

    def _write(self, table: str, change: Change, attempt: str) -> dict:
        """Write one change as a new part and return the table's updated manifest entry."""
        if isinstance(change, DataFrame):
            change = Replace(change)
        rows = change.rows
        parts_to_keep = []
        parts_to_compact = []
        entry = {"schema": rows.schema.jsonValue()}
        if isinstance(change, Upsert):
            entry |= {"keys": list(change.keys), "merge": dict(change.merge)}
        if table in self and not isinstance(change, Replace):
            parts = self._manifest["tables"][table]["parts"]
            parts_to_keep = _select_parts_to_keep(parts)
            if parts_to_compact := parts[len(parts_to_keep) :]:
                combined = rows.unionByName(self._scan(entry, parts_to_compact))
                rows = (
                    _merge_by_key(combined, entry)
                    if "merge" in entry
                    else combined.hint("rebalance")
                )
        relative_path = f"{table}/{attempt}"
        target = Location(self.spark, self.path) / relative_path
        partition_by = change.partition_by if isinstance(change, Replace) else None
        compression = change.compression if isinstance(change, Replace) else None
        part = {"folder": relative_path}
        if isinstance(change, Upsert) and change.by_key:
            n_rows = change.rows.count() + (
                self._scan(entry, parts_to_compact).count() if parts_to_compact else 0
            )
            part["buckets"] = min(
                1 << (n_rows // ROWS_PER_BUCKET).bit_length(), MAX_BUCKETS
            )
        if part.get("buckets", 1) > 1:
            bucketed = rows.withColumn(
                "bucket", _compute_bucket_id(entry, part["buckets"])
            )
            rows = bucketed.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket", *change.keys
            )
            partition_by = "bucket"
        rows.write.parquet(target.path, "errorifexists", partition_by, compression)
        return entry | {"parts": [*parts_to_keep, part | {"bytes": target.size()}]}


def _compute_bucket_id(entry: dict, n_buckets: int) -> Column:
    return pmod(xxhash64(entry["keys"][0]), n_buckets)


def _get_buckets_to_read(entry: dict, matching: DataFrame | None) -> set[int] | None:
    """Return bucket IDs for ``matching`` at the highest bucket count, or None for a full scan."""
    n_buckets = max(part.get("buckets", 1) for part in entry["parts"])
    if (
        matching is None
        or n_buckets == 1
        or (key := entry["keys"][0]) not in matching.columns
    ):
        return None
    typed_keys = matching.select(
        col(key).cast(StructType.fromJson(entry["schema"])[key].dataType)
    )
    return {
        bucket
        for (bucket,) in typed_keys.select(_compute_bucket_id(entry, n_buckets))
        .distinct()
        .collect()
    }


def _select_parts_to_keep(parts: list[dict]) -> list[dict]:
    """Return the leading parts to exclude from compaction.

    Once a table reaches ``MAX_PARTS``, each kept part must be larger than all later parts combined.
    A part therefore at least doubles whenever it is rewritten, which limits write amplification.
    """
    if len(parts) >= MAX_PARTS:
        for i, part in enumerate(parts):
            if part["bytes"] <= sum(
                later_part["bytes"] for later_part in parts[i + 1 :]
            ):
                return parts[:i]
    return parts


def _merge_by_key(rows: DataFrame, entry: dict) -> DataFrame:
    """Aggregate an upserted table to one row per key using its merge expressions."""
    aggregates = [
        expr(agg_expr).alias(column) for column, agg_expr in entry["merge"].items()
    ]
    return rows.groupBy(*entry["keys"]).agg(*aggregates).select(*rows.columns)
