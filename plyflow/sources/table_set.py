"""Parquet tables under one root folder that are updated atomically.

Jobs only write new Parquet folders. A small versioned manifest in ``_commits`` then lists the folders
that make up each table, so readers never see a partial update and an interrupted write leaves the
previous version intact. Only one job may write to a table set at a time.
"""

import json
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, pmod, xxhash64

from plyflow.filesystem import Location, UniqueFolder
from plyflow.operators.rows import conform_to_schema, empty_table
from plyflow.operators.skew import MaterializedKeys, filter_by_keys

# Compact this many folders of the same level into one, so the folder count grows logarithmically.
COMPACT_AT = 16
# Retain a replaced folder for this many versions, since readers may still be using it.
GRACE_VERSIONS = 60
# Target rows per bucket. Folders with more rows are bucketed if their table has a bucket column.
BUCKET_ROWS = 250_000


@dataclass(frozen=True)
class Table:
    """A table's name and schema.

    Adding rows to a table with a ``merge`` function is a merge-on-read upsert: only the added rows are written,
    and ``merge`` combines the rows for each key on read or compaction. It must give the same result regardless
    of earlier partial merges. If the stored rows are partial aggregates, ``present`` converts them to the
    output columns. A lookup reads only the buckets that contain the requested ``bucket_by`` values.
    """

    name: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    present: Callable[[DataFrame], DataFrame] | None = None
    bucket_by: str | None = None

    def bucket(self, n_buckets: int) -> Column:
        return pmod(xxhash64(col(self.bucket_by).cast("string")), n_buckets)


class TableSet:
    """The tables stored under ``root``, as of the version that was current when the set was opened."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._commits = Location(spark, f"{self.root}/_commits")
        latest_manifest = self._commits.last_name("[0-9]*.json")
        commit = (
            json.loads((self._commits / latest_manifest).read_text())
            if latest_manifest
            else {}
        )
        self.version: int = commit.get("version", 0)
        self.last_batch: int | None = commit.get("last_batch")
        self._folders: dict[str, list[dict]] = commit.get("tables", {})
        self._made: dict[UniqueFolder, int] = {}

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been written."""
        return table.name in self._folders

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        return self.last_batch is not None and batch_id <= self.last_batch

    def paths(self, table: Table) -> list[str]:
        """Return the paths of the table's current Parquet folders."""
        return self._uris(self._folders.get(table.name, []))

    def read(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has never been written."""
        return self._read(table, self.paths(table))

    def lookup(self, table: Table, keys: DataFrame | MaterializedKeys) -> DataFrame:
        """Return the rows that match ``keys``, applying the filter before merging."""
        folders = self._folders.get(table.name, [])
        bucket_counts = list(
            {folder["buckets"] for folder in folders if "buckets" in folder}
        )
        keys_df = keys.rows if isinstance(keys, MaterializedKeys) else keys
        bucket_sets = (
            keys_df.agg(
                *[collect_set(table.bucket(count)) for count in bucket_counts]
            ).first()
            if bucket_counts
            else ()
        )
        paths = self._uris([folder for folder in folders if "buckets" not in folder])
        for count, buckets in zip(bucket_counts, bucket_sets):
            bucket_dirs = {f"bucket={bucket}" for bucket in buckets}
            for uri in self._uris(
                [folder for folder in folders if folder.get("buckets") == count]
            ):
                paths += [
                    f"{uri}/{name}"
                    for name in bucket_dirs
                    if Location(self.spark, f"{uri}/{name}").exists()
                ]
        return self._read(table, paths, keys)

    @contextmanager
    def update(self, batch_id: int | None = None) -> Iterator[None]:
        """Atomically commit any ``add`` and ``replace`` calls in the block as one version."""
        previous_folders = self._folders
        self._folders = dict(previous_folders)
        try:
            yield
            if self._folders != previous_folders:
                self._commit(self.last_batch if batch_id is None else batch_id)
        except BaseException:
            self._folders = previous_folders
            raise
        self._remove_own_leftovers()

    def add(self, table: Table, df: DataFrame) -> DataFrame | None:
        """Append or upsert rows and return them as stored. Empty input leaves the table unchanged and returns None."""
        folder = self._write(table, df, level=0)
        if not folder["rows"]:
            return None
        if table.bucket_by and folder["rows"] > BUCKET_ROWS:
            (staging_folder,) = [
                created
                for created in list(self._made)
                if folder["path"].endswith(created.name)
            ]
            folder = self._write(
                table, self._scan(table, [staging_folder.uri]), 0, folder["rows"]
            )
            staging_folder.remove()
        folders = [*self._folders.get(table.name, []), folder]
        while (
            len(folders) >= COMPACT_AT
            and folders[-COMPACT_AT]["level"] == folders[-1]["level"]
        ):
            compaction_df = self._scan(table, self._uris(folders[-COMPACT_AT:]))
            n_rows = sum(entry.get("rows", 0) for entry in folders[-COMPACT_AT:])
            folders[-COMPACT_AT:] = [
                self._write(table, compaction_df, folders[-1]["level"] + 1, n_rows)
            ]
        self._folders[table.name] = folders
        return self._read(table, self._uris([folder]))

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table. ``df`` may be derived from the data it replaces."""
        self._folders[table.name] = [self._write(table, df, level=0)]
        return self.read(table)

    def _uris(self, folders: Sequence[dict]) -> list[str]:
        return [f"{self.root}/{folder['path']}" for folder in folders]

    def _scan(self, table: Table, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return empty_table(self.spark, table.schema)
        return self.spark.read.schema(table.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _read(
        self,
        table: Table,
        paths: Sequence[str],
        keys: DataFrame | MaterializedKeys | None = None,
    ) -> DataFrame:
        df = self._scan(table, paths)
        if keys is not None and paths:
            df = filter_by_keys(df, keys)
        if table.merge and len(paths) > 1:
            df = table.merge(df)
        return table.present(df) if table.present else df

    def _write(
        self, table: Table, df: DataFrame, level: int, expected_rows: int = 0
    ) -> dict:
        folder = UniqueFolder(
            self.spark, f"{self.root}/tables/{table.name}", f"v{self.version + 1}"
        )
        self._made[folder] = self.version
        entry = {"path": f"tables/{table.name}/{folder.name}", "level": level}
        observation = Observation()
        df = conform_to_schema(df, table.schema)
        if table.merge:
            df = conform_to_schema(table.merge(df), table.schema)
        if table.bucket_by and expected_rows > BUCKET_ROWS:
            entry["buckets"] = math.ceil(expected_rows / BUCKET_ROWS)
            df = df.withColumn("bucket", table.bucket(entry["buckets"]))
            df = df.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket", table.bucket_by
            )
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        observed_df.write.parquet(
            folder.uri, partitionBy="bucket" if "buckets" in entry else None
        )
        return entry | observation.get

    def _commit(self, batch_id: int | None) -> None:
        version = self.version + 1
        commit = {"version": version, "last_batch": batch_id, "tables": self._folders}
        self._commits.publish_text(f"{version:012d}.json", json.dumps(commit, indent=1))
        self.version, self.last_batch = version, batch_id

    def _remove_own_leftovers(self) -> None:
        """Remove folders written by this instance that no recent version references."""
        referenced_uris = {
            uri for folders in self._folders.values() for uri in self._uris(folders)
        }
        for folder, last_referenced_version in list(self._made.items()):
            if folder.uri in referenced_uris:
                self._made[folder] = self.version
            elif self.version - last_referenced_version > GRACE_VERSIONS:
                folder.remove()
                del self._made[folder]
