"""Versioned table storage in which overwrites and appends never modify existing data.

Each write goes to a new numbered subfolder, ``<folder>/<table>/<number>-<attempt>``, and is
committed once Spark writes its ``_SUCCESS`` marker. Readers therefore see either the old or the new
data, never a mix, even if a job fails partway. Each table supports only one writer at a time.

A version can have companion tables, which are stored inside its folder and superseded with it. One
of them is the patch, which buffers upserted rows until it is large enough to justify compaction.
"""

import logging
import uuid
from collections.abc import Callable, Sequence
from functools import partial
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firmbook.operators.joins import upsert_rows
from firmbook.sources import files
from firmbook.sources.scratch import scratch_path

logger = logging.getLogger(__name__)

MAX_PATCH_SHARE = 0.2
MAX_LOOSE_BATCHES = 16

Rewrite = Callable[[DataFrame], object]

_PATCH = "patch"
# A batch folder with this suffix also contains the rows of all earlier batches.
_MERGED_SUFFIX = "-merged"
_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Only folders written by the current run may be deleted.
_written_in_this_run: set[str] = set()


class MissingTableError(LookupError):
    """Raised when a table has no committed version in the store."""


class TableStore:
    """A folder of tables on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = files.qualify_path(spark, str(folder))

    @classmethod
    def temporary(cls, spark: SparkSession) -> "TableStore":
        """Create an empty store in the application's scratch space."""
        return cls(spark, scratch_path(spark, "store"))

    def versions(self, name: str) -> dict[int, str]:
        """Map a table's committed version numbers to their paths, oldest first."""
        paths = self._completed(files.escape_glob(f"{self.folder}/{name}"))
        return {_parse_folder_number(path): path for path in paths}

    def holds(self, name: str) -> bool:
        return bool(self.versions(name))

    def location(self, name: str) -> str:
        """Return the current version's path. Compact the table before external tools read it."""
        versions = self.versions(name)
        if not versions:
            raise MissingTableError(f"{self.folder} holds no table {name!r}")
        return versions[max(versions)]

    def companion(self, name: str, kind: str) -> str:
        """Return the name of a companion table of the given table's current version."""
        return f"{self.location(name).removeprefix(self.folder + '/')}/_{kind}"

    def read(
        self,
        name: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
        prefer: str | None = None,
    ) -> DataFrame:
        """Read the table's current snapshot. Later overwrites do not affect the result.

        ``prefer`` names a companion kind with the same rows, which is read instead if it exists.
        """
        preferred = prefer and self.companion(name, prefer)
        version_path = self.location(
            preferred if preferred and self.holds(preferred) else name
        )
        if not self.holds(patch_name := self.companion(name, _PATCH)):
            return self.read_version(version_path, schema, file_format)
        patch_df = self.read(patch_name, schema)
        base_df = self.read_version(version_path, patch_df.schema, file_format)
        return upsert_rows(base_df, patch_df, key=patch_df.columns[0])

    def read_version(
        self,
        version_path: str,
        schema: StructType | str | None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Read a single version from a path returned by ``versions``."""
        return self.spark.read.load(
            files.escape_glob(version_path), file_format, schema
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        tag: str = "",
        **options: str,
    ) -> DataFrame:
        """Write ``df`` as a new version of the table and return it, read back from storage.

        ``tag`` is appended to the new version's path.
        """
        path = self._new_path(name, max(self.versions(name), default=0) + 1) + tag
        self._write(df, path, file_format, partition_by, **options)
        return self.read_version(path, df.schema, file_format)

    def export(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> DataFrame:
        """Replace a table and prune its old versions so external tools don't read stale data."""
        written_df = self.replace(name, df, file_format, partition_by, **options)
        self.prune(name)
        return written_df

    def upsert(self, name: str, df: DataFrame, rewrite: Rewrite | None = None) -> None:
        """Atomically upsert a materialized ``df``, whose first column is the table's key.

        Columns that exist only in ``df`` are null for all other rows.
        """
        patch_name = self.companion(name, _PATCH)
        if self.holds(patch_name):
            df = upsert_rows(self.read(patch_name, df.schema), df, key=df.columns[0])
        self.replace(patch_name, df)
        if self.size_bytes(patch_name) > MAX_PATCH_SHARE * self.size_bytes(name):
            self.compact(name, rewrite)

    def compact(self, name: str, rewrite: Rewrite | None = None) -> None:
        """Merge the table's patch, if any, into a new version, written by ``rewrite`` if given."""
        if self.holds(self.companion(name, _PATCH)):
            (rewrite or partial(self.replace, name))(self.read(name))

    def size_bytes(self, name: str) -> int:
        """Return the size of an unpartitioned table's current data files, or 0 if it is missing."""
        if not self.holds(name):
            return 0
        patch_bytes = self.size_bytes(self.companion(name, _PATCH))
        return files.folder_bytes(self.spark, self.location(name)) + patch_bytes

    def append_batch(self, name: str, batch_id: int, df: DataFrame) -> None:
        """Append a micro-batch to an append-only table, skipping it if already committed."""
        if not self._completed(
            files.escape_glob(f"{self.folder}/{name}"), f"{batch_id:08d}"
        ):
            self._write(df, self._new_path(name, batch_id))

    def read_batches(
        self, name: str, schema: StructType | str, parts: Sequence[object] | None = None
    ) -> DataFrame:
        """Read an append-only table. The result is empty until the first batch is committed.

        If ``parts`` is given, read the partitions ``<name>/<part>`` instead; "*" matches all.
        """
        table_glob = files.escape_glob(f"{self.folder}/{name}")
        patterns = (
            [table_glob]
            if parts is None
            else [f"{table_glob}/{part}" for part in parts]
        )
        paths = _get_active_batches(
            [path for pattern in patterns for path in self._completed(pattern)]
        )
        return self.spark.read.schema(schema).parquet(*map(files.escape_glob, paths))

    def merge_batches(
        self,
        name: str,
        schema: StructType | str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Compact an append-only table with ``merge_fn`` once it exceeds ``MAX_LOOSE_BATCHES``.

        Superseded batches are retained for in-flight readers until the next merge, which deletes
        those written by the current run.
        """
        batch_paths = self._completed(files.escape_glob(f"{self.folder}/{name}"))
        active = _get_active_batches(batch_paths)
        if len(active) > MAX_LOOSE_BATCHES:
            merged_df = merge_fn(self.read_batches(name, schema))
            self._write(
                merged_df,
                self._new_path(name, _parse_folder_number(active[-1])) + _MERGED_SUFFIX,
            )
            for path in _written_in_this_run.intersection(batch_paths).difference(
                active
            ):
                self._remove(path)

    def checkpoint_location(self, stream_name: str) -> str:
        """Return the checkpoint path for a stream that writes to this store."""
        return f"{self.folder}/_checkpoints/{stream_name}"

    def prune(self, name: str, spare: int = 0) -> list[str]:
        """Delete a table's superseded versions and patches that were written by the current run.

        The latest ``spare`` of each are retained for in-flight readers. Superseded folders written
        by other runs are never deleted; their paths are logged and returned instead.
        """
        stale_paths = []
        for table_name in (name, self.companion(name, _PATCH)):
            for version_path in list(self.versions(table_name).values())[: -1 - spare]:
                if version_path in _written_in_this_run:
                    self._remove(version_path)
                else:
                    stale_paths.append(version_path)
        if stale_paths:
            logger.info(
                "These folders are superseded and can be deleted: %s",
                " ".join(stale_paths),
            )
        return stale_paths

    def _remove(self, path: str) -> None:
        _written_in_this_run.remove(path)
        file_system, hadoop_path = files.resolve_hadoop_path(self.spark, path)
        file_system.delete(hadoop_path, True)

    def _completed(self, table_glob: str, version_glob: str = "[0-9]*") -> list[str]:
        markers = files.glob(
            self.spark, f"{table_glob}/{version_glob}-*/{_SUCCESS_MARKER}"
        )
        return [marker.removesuffix(f"/{_SUCCESS_MARKER}") for marker in markers]

    def _new_path(self, name: str, version: int) -> str:
        return f"{self.folder}/{name}/{version:08d}-{uuid.uuid4().hex[:8]}"

    @staticmethod
    def _write(
        df: DataFrame,
        path: str,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> None:
        compression = {"compression": "zstd"} if file_format == "parquet" else {}
        writer = df.write.options(**(compression | options | _SUCCESS_MARKER_OPTIONS))
        writer.partitionBy(*partition_by).save(path, file_format)
        _written_in_this_run.add(path)


def _parse_folder_number(folder: str) -> int:
    return int(basename(folder).partition("-")[0])


def _get_active_batches(batch_paths: Sequence[str]) -> list[str]:
    """Drop batches superseded by a merged batch. Paths may span tables and must be oldest first."""
    merged_by_table = {
        dirname(path): path for path in batch_paths if path.endswith(_MERGED_SUFFIX)
    }

    def is_active(path: str) -> bool:
        latest = merged_by_table.get(dirname(path), path)
        return path == latest or _parse_folder_number(path) > _parse_folder_number(
            latest
        )

    return list(filter(is_active, batch_paths))
