"""A versioned Parquet table with a commit log, for clusters without a transactional table format."""

import json
import uuid
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from loadwright.errors import ConfigurationError, TableStateError
from loadwright.functions.columns import all_of, column, quote_name
from loadwright.operators.frames import conform_to_schema
from loadwright.operators.joins import with_join_hint, total_bytes
from loadwright.sources import filesystem

_VERSION_COLUMN = "_version"


class VersionedTable:
    """A single-writer, merge-on-read table whose versions are stored under one folder.

    New rows are written to a separate folder and become visible only when a commit file references it. An interrupted
    job therefore leaves the previous version readable, and a new version can be computed from the current one.

    Changes are written incrementally. Updated and deleted keys are stored as tombstones, which hide older rows with
    those keys from readers until ``compact`` rewrites the table. Files are never deleted; ``superseded_folders``
    lists the folders that a retention policy can remove.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def latest_version(self) -> int:
        """Return the latest version number, or 0 if there are no commits."""
        names = filesystem.list_child_names(self.spark, f"{self.path}/commits")
        return max((int(name.removesuffix(".json")) for name in names), default=0)

    def read(self, version: int | None = None) -> DataFrame | None:
        """Read the given version, defaulting to the latest. Return None if there are no commits."""
        version = self.latest_version() if version is None else version
        if version == 0:
            return None
        commit = self._read_commit(version)
        schema = StructType.fromJson(commit["schema"])
        tombstones_by_keys = defaultdict(list)
        for entry in commit["tombstones"]:
            tombstones_by_keys[tuple(entry["keys"])].append(entry)

        df = self._scan(commit["folders"], schema).alias("row")
        for keys, entries in tombstones_by_keys.items():
            keys_df = self._scan(
                [entry["folder"] for entry in entries],
                StructType([schema[key] for key in keys]),
            )
            tombstones_df = with_join_hint(
                keys_df, sum(entry["bytes"] for entry in entries)
            ).alias("tombstone")
            keys_match = all_of(
                col(f"row.{key}") == col(f"tombstone.{key}")
                for key in map(quote_name, keys)
            )
            is_older = coalesce(f"row.{_VERSION_COLUMN}", lit(0)) < col(
                f"tombstone.{_VERSION_COLUMN}"
            )
            df = df.join(tombstones_df, keys_match & is_older, "left_anti")
        return df.select(*map(column, schema.names))

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Commit ``df`` as the full contents of the next version and read it back.

        Pass an explicit ``version`` to make retries idempotent: if that version is already committed, it is
        returned unchanged.
        """
        version = self.latest_version() + 1 if version is None else version
        if not filesystem.exists(self.spark, self._commit_path(version)):
            self._commit_whole(df, version, self._commit_path(version))
        return self.read(version)

    def append(self, df: DataFrame) -> DataFrame:
        """Commit a new version with ``df`` appended to the current rows."""
        return self._change(df, (), None, None)

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        version: int | None = None,
        deleting: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``df`` as a new version, replacing all rows that match on ``keys``. Null keys never match.

        Existing rows that match ``deleting`` are deleted in the same commit. ``version`` works as in ``write``.
        """
        if not keys:
            raise ConfigurationError("a keyed change needs the name of its key column")
        return self._change(df, keys, deleting, version)

    def delete(self, keys_df: DataFrame) -> DataFrame:
        """Commit a new version without the rows that match ``keys_df`` on all of its columns."""
        if not keys_df.columns:
            raise ConfigurationError("a keyed change needs the name of its key column")
        if self.latest_version() == 0:
            raise TableStateError(f"{self.path} has no version to delete from")
        return self._change(None, (), keys_df, None)

    def compact(self) -> DataFrame | None:
        """Rewrite the current version as one folder without tombstones, keeping its rows and version number."""
        version = self.latest_version()
        if len(self._folders(version)) > 1:
            self._commit_whole(
                self.read(version), version, self._compaction_path(version)
            )
        return self.read(version)

    def superseded_folders(self) -> list[str]:
        """List the data folders, complete or partial, that predate the current version and are not used by it."""
        version = self.latest_version()
        unreferenced = set(
            filesystem.list_child_names(self.spark, f"{self.path}/data")
        ) - set(self._folders(version))
        return [
            self._data_path(name)
            for name in sorted(unreferenced)
            if name < f"{version:08d}"
        ]

    def _change(
        self,
        df: DataFrame | None,
        keys: Sequence[str],
        deleting: DataFrame | None,
        version: int | None,
    ) -> DataFrame:
        version = self.latest_version() + 1 if version is None else version
        if version == 1 or filesystem.exists(self.spark, self._commit_path(version)):
            return self.write(df, version)
        commit = self._read_commit(version - 1)
        tombstone_dfs = [] if deleting is None else [deleting]
        schema = StructType.fromJson(commit["schema"])
        if df is not None:
            schema = StructType(
                [
                    *schema,
                    *(field for field in df.schema if field.name not in schema.names),
                ]
            )
            commit["folders"].append(
                self._write_folder(conform_to_schema(df, schema), version)
            )
            if keys:
                tombstone_dfs.append(
                    self._scan(commit["folders"][-1:], schema).select(
                        *map(column, keys)
                    )
                )
        for keys_df in tombstone_dfs:
            deduped_df = conform_to_schema(
                keys_df, StructType([schema[key] for key in keys_df.columns])
            ).distinct()
            metrics = Observation()
            folder = self._write_folder(
                deduped_df.observe(metrics, total_bytes(deduped_df).alias("bytes")),
                version,
            )
            commit["tombstones"].append(
                {"folder": folder, "keys": deduped_df.columns, **metrics.get}
            )
        self._publish(
            {**commit, "schema": schema.jsonValue()}, self._commit_path(version)
        )
        return self.read(version)

    def _commit_whole(self, df: DataFrame, version: int, path: str) -> None:
        self._publish(
            {
                "folders": [self._write_folder(df, version)],
                "schema": df.schema.jsonValue(),
            },
            path,
        )

    def _write_folder(self, df: DataFrame, version: int) -> str:
        name = f"{version:08d}-{uuid.uuid4().hex[:12]}"
        df.withColumn(_VERSION_COLUMN, lit(version)).write.parquet(
            self._data_path(name)
        )
        return name

    def _publish(self, commit: dict, path: str) -> None:
        staging_path = f"{self.path}/_drafts/{uuid.uuid4().hex}"
        filesystem.write_json(self.spark, staging_path, commit)
        filesystem.move(self.spark, {staging_path: path})

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(
            StructType([*schema]).add(_VERSION_COLUMN, "integer")
        )
        return reader.parquet(*map(self._data_path, folders))

    def _folders(self, version: int) -> list[str]:
        if version == 0:
            return []
        commit = self._read_commit(version)
        return [
            *commit["folders"],
            *(entry["folder"] for entry in commit["tombstones"]),
        ]

    def _read_commit(self, version: int) -> dict:
        is_compacted = filesystem.exists(self.spark, self._compaction_path(version))
        path = (
            self._compaction_path(version)
            if is_compacted
            else self._commit_path(version)
        )
        return {"tombstones": [], **json.loads(filesystem.read_text(self.spark, path))}

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:08d}.json"

    def _compaction_path(self, version: int) -> str:
        return f"{self.path}/compactions/{version:08d}.json"

    def _data_path(self, name: str) -> str:
        return f"{self.path}/data/{name}"
