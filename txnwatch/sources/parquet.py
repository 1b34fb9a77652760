"""Parquet-backed implementation of `Store`."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.operators.relational import union_all
from txnwatch.operators.skew import lookup_join, prefilter_by_keys
from txnwatch.runtime.files import OwnedFolder, SharedPath
from txnwatch.runtime.workspace import cached, write_and_read
from txnwatch.schemas import ALERTS, Table
from txnwatch.sources.store import Store
from txnwatch.sources.tables import TableFolder, empty_table, create_file_stream_reader

log = logging.getLogger(__name__)

# Appends of up to this many rows are written as single files in a shared directory. With one
# directory per append, every micro-batch of a long-running stream would list thousands of them.
_SMALL_LOAD_ROWS = 10_000
_SMALL_LOAD_PARTITION = "load=small"

# String IDs make up most of a table's size, and Spark's default codec cannot compress them.
_COMPRESSION = "zstd"

# High-water mark for alert IDs, saved on rewrite because the highest-ID alert may be deleted.
_LAST_ID_FILE = "_last_id.txt"
# Cached maximum alert ID. Only used to reduce scanning, and may be stale or missing.
_ID_HINT_FILE = "_id_hint.txt"
# Manifest of the existing files that a version reuses unchanged, one per line.
_RETAINED_FILES_MANIFEST = "_kept_files.txt"


class ParquetStore(Store):
    """Versioned Parquet tables, laid out as `<root>/<table>/v<version>/load=<id>/`.

    Writes are staged and then committed with an atomic rename, so readers and restarted jobs never
    see a partial write. A rewrite creates a new version, and reads use only the latest one.

    If `base` is given, each table initially contains the rows of the base table with the same name.
    Base data is read in place and is never copied or modified.
    """

    def __init__(
        self, spark: SparkSession, root: str, base: TableFolder | None = None
    ) -> None:
        super().__init__(spark)
        self._root = SharedPath(spark, root)
        self._base = base
        self._upserted: dict[str, OwnedFolder] = {}

    def version(self, table: Table) -> int:
        """Return the table's current version, which is the number of times it was rewritten."""
        return max(self._versions(table), default=0)

    def create(self, table: Table) -> None:
        schema_file = self._declaration(table)
        if not schema_file.exists():
            schema_file.publish_text(table.ddl)
        elif schema_file.read_text() != table.ddl:
            raise ValueError(
                f"{table.name} exists with other columns: see {schema_file}"
            )

    def read(self, table: Table) -> DataFrame:
        return union_all(
            self._scans(table).values() or [empty_table(self.spark, table)]
        )

    def read_with_origin(self, table: Table) -> DataFrame:
        """Read the table with an `is_new` column, which is false for rows from the base table."""
        scans = self._scans(table) or {"loads": empty_table(self.spark, table)}
        return union_all(
            scan.withColumn("is_new", F.lit(origin == "loads"))
            for origin, scan in scans.items()
        )

    def read_with_file(self, table: Table) -> DataFrame:
        """Read the table with each row's source `file`. Filtering on it prunes the other files."""
        empty_df = empty_table(self.spark, table).withColumn("file", F.lit(""))
        file_col = F.col("_metadata.file_path").alias("file")
        return union_all(
            [s.select("*", file_col) for s in self._scans(table).values()] or [empty_df]
        )

    def stream(self, table: Table) -> DataFrame:
        """Stream the rows appended to a table. The table must be append-only."""
        version_dir = str(self._folder(table, self.version(table)).make_folder())
        return (
            create_file_stream_reader(self.spark)
            .schema(table.ddl)
            .parquet(version_dir, recursiveFileLookup=True)
        )

    def append(self, table: Table, df: DataFrame) -> int:
        staging_dir, load_partition, row_count = self._stage(table, df)
        if row_count:
            load_dir = staging_dir / load_partition
            version_dir = self._folder(table, self.version(table))
            if row_count <= _SMALL_LOAD_ROWS:
                file = self._as_one_file(table, load_dir, staging_dir / "merged")
                file.move_to(
                    version_dir
                    / f"{_SMALL_LOAD_PARTITION}/part-{uuid.uuid4().hex}.parquet"
                )
            else:
                load_dir.move_to(version_dir / load_partition)
            log.info("added %d rows to %s", row_count, table.name)
        staging_dir.remove()
        return row_count

    def replace(self, table: Table, df: DataFrame) -> int:
        """Overwrite the table with `df` and return the number of rows written.

        `df` may be derived from the table itself. The previous version remains available to active
        readers until its owner deletes it (see `superseded`).
        """
        return self._rewrite(table, df)[1]

    def replace_files(
        self, table: Table, files: Iterable[str], df: DataFrame, partition_col: str
    ) -> None:
        """Replace the rows in `files` with `df`, partitioned by `partition_col`.

        Other files are neither read nor moved: the new version references them in its manifest.
        """
        current_files = _normalize_uris(self.read(table).inputFiles())
        replaced_files = _normalize_uris(files)
        if unknown_files := replaced_files - current_files:
            raise ValueError(f"{min(unknown_files)} is not part of {table.name}")
        staging_dir, load_partition = self._new_load(table)
        rebalanced_df = df.select(*table.columns, partition_col).hint(
            "rebalance", partition_col
        )
        rebalanced_df.write.partitionBy(partition_col).parquet(
            f"{staging_dir}/{load_partition}", compression=_COMPRESSION
        )
        root = f"{self._root.uri}/"
        retained_files = sorted(
            file.removeprefix(root) for file in current_files - replaced_files
        )
        (staging_dir / _RETAINED_FILES_MANIFEST).write_text("\n".join(retained_files))
        self._publish(table, staging_dir)
        log.info(
            "rewrote %d of the %d files of %s",
            len(replaced_files),
            len(current_files),
            table.name,
        )

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Insert rows with new keys and replace rows with matching keys.

        This rewrites the whole table, so it is intended for aggregate tables. Streams upsert
        repeatedly, so the version written by this instance's previous upsert is deleted.
        """
        self.create(table)
        unchanged_df = lookup_join(
            self.read(table), df.select(*table.key), table.key, "left_anti"
        )
        merged_df = unchanged_df.unionByName(table.conform(df))
        version_dir, _ = self._rewrite(table, merged_df.hint("rebalance"))
        if previous_dir := self._upserted.get(table.name):
            previous_dir.remove()
        self._upserted[table.name] = version_dir

    def compact(self, table: Table) -> int:
        """Compact the small files produced by streaming writes into a few large ones."""
        return self.replace(table, self.read(table).hint("rebalance"))

    def superseded(self, table: Table) -> list[str]:
        """List obsolete paths: old version directories, or unused files in partly retained ones."""
        retained_files = self._kept_files(table, self.version(table))
        obsolete_paths = []
        for version in self._versions(table)[:-1]:
            version_dir = str(self._folder(table, version))
            files = _normalize_uris(
                self._scan(table, version_dir).inputFiles() if retained_files else ()
            )
            obsolete_paths += (
                sorted(files - retained_files)
                if files & retained_files
                else [version_dir]
            )
        return obsolete_paths

    def last_alert_id(self) -> int:
        """Return the highest alert ID used, scanning only files with IDs above the known maximum."""
        last_id_file = self._folder(ALERTS, self.version(ALERTS)) / _LAST_ID_FILE
        hint_file = self._root / f"{ALERTS.name}/{_ID_HINT_FILE}"
        known_max_id = max(
            int(file.exists() and file.read_text() or 0)
            for file in (last_id_file, hint_file)
        )
        new_max_id = (
            self.alerts.filter(F.col("alert_id") > known_max_id)
            .agg(F.max("alert_id"))
            .first()[0]
        )
        if new_max_id:
            hint_file.write_text(str(new_max_id))
        return new_max_id or known_max_id

    def _append_absent(self, table: Table, df: DataFrame, micro_batch: bool) -> int:
        """Append rows with new keys. Parquet has no index, so the existing keys are scanned.

        For a micro-batch, the existing keys are not shuffled, and files outside the batch's min/max
        range for a `bigint` key column are skipped.
        """
        scans = self._scans(table)
        if not scans:
            return self.append(table, df)
        existing_df = union_all(scans.values())
        key_cols = list(table.key)
        if not micro_batch:
            return self.append(table, df.join(existing_df, key_cols, "left_anti"))
        bigint_cols = [name for name in key_cols if table.columns[name] == "bigint"]
        with cached(df):
            min_max_exprs = (F.array(F.min(name), F.max(name)) for name in bigint_cols)
            row_count, *key_ranges = df.agg(F.count("*"), *min_max_exprs).first()
            if not row_count:
                return 0
            for name, (low, high) in zip(bigint_cols, key_ranges):
                existing_df = existing_df.filter(F.col(name).between(low, high))
            prefiltered_df = prefilter_by_keys(existing_df, df, key_cols[0], row_count)
            return self.append(table, df.join(prefiltered_df, key_cols, "left_anti"))

    def _as_one_file(
        self, table: Table, load_dir: SharedPath, scratch_dir: SharedPath
    ) -> SharedPath:
        if len(load_dir.names("part-")) > 1:
            df = self.spark.read.schema(table.ddl).parquet(str(load_dir))
            df.coalesce(1).write.parquet(
                str(load_dir := scratch_dir), compression=_COMPRESSION
            )
        return load_dir / load_dir.names("part-")[0]

    def _scans(self, table: Table) -> dict[str, DataFrame]:
        """Return scans of the table's `base` data and its `loads`, omitting either if absent."""
        version, scans = self.version(table), {}
        if version == 0 and self._base and self._base.holds(table):
            scans["base"] = self._base.read(table)
        if not (version_dir := self._folder(table, version)).is_empty():
            scans["loads"] = self._scan(
                table, str(version_dir), *self._kept_files(table, version)
            )
        if not scans and not self._declaration(table).exists():
            raise FileNotFoundError(f"{self._root} has no table {table.name}")
        return scans

    def _scan(self, table: Table, *paths: str) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(
            *sorted(paths), recursiveFileLookup=True
        )

    def _kept_files(self, table: Table, version: int) -> set[str]:
        """Resolve the manifest's files. Paths in the store are relative, so it can be relocated."""
        if (
            not version
            or not (
                manifest := self._folder(table, version) / _RETAINED_FILES_MANIFEST
            ).exists()
        ):
            return set()
        root = self._root.uri
        paths = manifest.read_text().splitlines()
        return {path if ":/" in path else f"{root}/{path}" for path in paths}

    def _declaration(self, table: Table) -> SharedPath:
        return self._root / f"{table.name}/_schema.txt"

    def _versions(self, table: Table) -> list[int]:
        return sorted(int(name[1:]) for name in (self._root / table.name).names("v"))

    def _folder(self, table: Table, version: int) -> SharedPath:
        return self._root / f"{table.name}/v{version}"

    def _rewrite(self, table: Table, df: DataFrame) -> tuple[OwnedFolder, int]:
        """Write the table's next version and return its directory and row count."""
        staging_dir, _, row_count = self._stage(table, df)
        version_dir = self._publish(table, staging_dir)
        log.info("rewrote %s with %d rows", table.name, row_count)
        return version_dir, row_count

    def _publish(self, table: Table, staging_dir: OwnedFolder) -> OwnedFolder:
        if table == ALERTS:
            (staging_dir / _LAST_ID_FILE).write_text(str(self.last_alert_id()))
        return staging_dir.publish_as(self._folder(table, self.version(table) + 1))

    def _stage(self, table: Table, df: DataFrame) -> tuple[OwnedFolder, str, int]:
        """Stage `df` as one load and return the staging directory, partition name and row count."""
        staging_dir, load_partition = self._new_load(table)
        staged_df = write_and_read(
            table.conform(df), f"{staging_dir}/{load_partition}", _COMPRESSION
        )
        return staging_dir, load_partition, staged_df.count()

    def _new_load(self, table: Table) -> tuple[OwnedFolder, str]:
        self.create(table)
        return self._root.new_child(f"staging/{table.name}"), f"load={uuid.uuid4().hex}"


def _normalize_uris(uris: Iterable[str]) -> set[str]:
    """Normalize Spark's various file URI formats to match `SharedPath.uri`."""
    return {unquote(uri).replace(":///", ":/", 1) for uri in uris}
