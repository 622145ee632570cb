"""A copy-on-write Parquet table with atomic commits, for clusters without a table format.

Each commit writes the affected partitions to a new directory under ``data``, then adds a small
manifest under ``versions`` whose ``homes`` field maps each partition to its data directory. Readers
that start before the manifest exists see the previous snapshot. Concurrent writers are not
supported.

A long-running writer deletes its own data directories once they have been unreferenced for
``KEPT_VERSIONS`` commits. It never deletes data written by an earlier run.
"""

import logging
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbflow.folder import Folder
from kerbflow.schemas import conform_to_schema, empty_dataframe
from kerbflow.session import cached
from kerbflow.sinks.lake import distinct_values, write_partitioned

# Gives readers 30 minutes to finish when a stream commits once a minute.
KEPT_VERSIONS = 30

_WHOLE_TABLE = ""
_NO_VERSION = {"number": 0, "homes": {}, "progress": {}}

_log = logging.getLogger(__name__)


class VersionedTable:
    """A table at ``path`` whose commits replace partitions of the first ``partition_by`` column.

    That column must be a non-null date, integer or simple single-word string. Each commit can
    record ``progress`` metadata, such as the last batch applied, atomically with the rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = list(partition_by)
        self._data = Folder(spark, f"{path}/data")
        self._versions = Folder(spark, f"{path}/versions")
        # Maps each data directory written by this instance to the last version that referenced it.
        self._own_homes: dict[str, int] = {}
        self._newest_seen: dict | None = None

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._current()["number"] > 0

    def progress(self) -> dict:
        """Return the progress metadata accumulated across commits."""
        return self._current()["progress"]

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to values of the first partition column."""
        partition_dirs = self._current()["homes"]
        if partitions is not None:
            partition_dirs = {
                name: partition_dirs[name]
                for name in self._names(partitions) & partition_dirs.keys()
            }
        return self._load(partition_dirs)

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable | None = None,
        progress: dict | None = None,
        check: Callable[[DataFrame], None] | None = None,
        gathered: bool = False,
    ) -> None:
        """Replace the given partitions (by default, the whole table) with ``rows``.

        ``check`` receives the data read back from the new files and can abort the commit by
        raising. Set ``gathered`` to skip the shuffle if each task holds only a few partitions.
        """
        current_version = self._current()
        written_partitions = self._write(conform_to_schema(rows, self.schema), gathered)
        unchanged_partitions = {}
        if partitions is not None:
            target_partitions = self._names(partitions)
            if unexpected_partitions := written_partitions.keys() - target_partitions:
                raise ValueError(
                    f"rows lie outside the partitions to replace: {sorted(unexpected_partitions)}"
                )
            unchanged_partitions = {
                name: data_dir
                for name, data_dir in current_version["homes"].items()
                if name not in target_partitions
            }
        if check:
            check(self._load(written_partitions))
        version = {
            "number": current_version["number"] + 1,
            "homes": unchanged_partitions | written_partitions,
            "progress": current_version["progress"] | (progress or {}),
        }
        self._versions.write_json(_version_file_name(version["number"]), version)
        self._newest_seen = version
        _log.info("committed version %d of %s", version["number"], self._data.path)
        self._expire_own_homes(set(written_partitions.values()), version)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        progress: dict | None = None,
    ) -> None:
        """Rewrite the partitions affected by ``changes`` with ``merge_fn(existing, changes)``."""
        changes = conform_to_schema(changes, self.schema)
        if not self.partition_by:
            self.replace(merge_fn(self.read(), changes), progress=progress)
            return
        with cached(changes):
            if affected_partitions := distinct_values(changes, self.partition_by[0]):
                self.replace(
                    merge_fn(self.read(affected_partitions), changes),
                    affected_partitions,
                    progress,
                )

    def upsert(self, changes: DataFrame, key: Sequence[str]) -> None:
        """Insert or replace rows by ``key``. A key must not move between partitions."""

        def apply_upsert(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
            return existing_df.join(changes_df, list(key), "anti").unionByName(
                changes_df
            )

        self.merge(changes, apply_upsert)

    def unused_folders(self) -> list[str]:
        """List data directories unreferenced by the current version, for the owner to expire.

        The result may include directories that are still being written or read.
        """
        referenced_dirs = set(self._current()["homes"].values())
        return [
            (self._data / data_dir).path
            for data_dir in self._data.names()
            if data_dir not in referenced_dirs
        ]

    def _expire_own_homes(self, new_dirs: set[str], version: dict) -> None:
        referenced_dirs = self._own_homes.keys() & version["homes"].values()
        self._own_homes |= dict.fromkeys(new_dirs | referenced_dirs, version["number"])
        for data_dir, last_used_version in list(self._own_homes.items()):
            if version["number"] - last_used_version > KEPT_VERSIONS:
                (self._data / data_dir).remove()
                del self._own_homes[data_dir]

    def _current(self) -> dict:
        """Return the latest manifest. Lists versions once, then only checks for the next number."""
        version = self._newest_seen
        if version is None:
            names = self._versions.names()
            version = self._versions.read_json(names[-1]) if names else _NO_VERSION
        while (
            self._versions / (name := _version_file_name(version["number"] + 1))
        ).exists():
            version = self._versions.read_json(name)
        self._newest_seen = version
        return version

    def _names(self, partitions: Iterable) -> set[str]:
        return {f"{self.partition_by[0]}={value}" for value in partitions}

    def _write(self, rows: DataFrame, gathered: bool) -> dict[str, str]:
        """Write ``rows`` to a new data directory and map each partition name to that directory."""
        data_dir = f"change=c{uuid.uuid4().hex}"
        folder = self._data / data_dir
        write_partitioned(
            rows, folder.path, self.partition_by, "errorifexists", gathered
        )
        return dict.fromkeys(
            folder.names() if self.partition_by else [_WHOLE_TABLE], data_dir
        )

    def _load(self, homes: dict[str, str]) -> DataFrame:
        if not homes:
            return empty_dataframe(self.spark, self.schema)
        paths = [
            f"{self._data.path}/{data_dir}/{name}" for name, data_dir in homes.items()
        ]
        reader = self.spark.read.schema(self.schema).option("basePath", self._data.path)
        return conform_to_schema(reader.parquet(*paths), self.schema)


def _version_file_name(number: int) -> str:
    return f"{number:010d}.json"
