"""Versioned Parquet tables with atomic commits.

Overwriting a directory in place loses the table if the job fails midway, and cannot be done while
the directory is being read. Each write therefore goes to a new directory and is committed by
adding a small numbered manifest that lists the active directories::

    <target>/<table>/<write id>/[slice=<value>/]part-*.parquet
    <target>/<table>/_versions/0000000001.json

A failed job leaves the previous version intact. This module never deletes data;
``StoredTable.superseded_folders`` lists what a retention policy may remove. Concurrent writes to
the same table are not supported.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tallyhouse.sources.folders import Folder, resolve_target
from tallyhouse.sources.schemas import SchemaError

_SLICE = "slice"
_FOLDERS_PER_MERGE = 8


@dataclass(frozen=True)
class Layout:
    """Physical layout of a table's files.

    ``cluster_by`` range-partitions and sorts by those columns, so that filters on them skip most
    files. ``slice_by`` splits the table into partitions (slices) that can be overwritten
    independently; it must have low cardinality and no null or empty values. ``lookup_by`` adds
    Bloom filters for point lookups.
    """

    cluster_by: Sequence[str] = ()
    slice_by: Column | None = None
    lookup_by: Sequence[str] = ()


@dataclass(frozen=True)
class _Version:
    number: int = 0
    columns: Mapping[str, str] = field(default_factory=dict)
    folders: Mapping[str, str] = field(default_factory=dict)
    changed: Sequence[str] = ()
    progress: Mapping[str, object] = field(default_factory=dict)


class StoredTable:
    """A table under a target directory, as of this instance's creation or its last write."""

    def __init__(
        self,
        spark: SparkSession,
        target: str | None,
        name: str,
        layout: Layout = Layout(),
    ):
        self.spark = spark
        self.name = name
        self.layout = layout
        self.path = f"{resolve_target(spark, target)}/{name}"
        self._versions = Folder(spark, f"{self.path}/_versions")
        self._views = Folder(spark, f"{self.path}/_views")
        self._current = self._latest_version()

    @property
    def version(self) -> int:
        """The current version number, incremented on each commit."""
        return self._current.number

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return self.version > 0

    @property
    def progress(self) -> Mapping[str, object]:
        """Input progress recorded by the last write, committed atomically with the data."""
        return self._current.progress

    @property
    def changed_slices(self) -> Sequence[str]:
        """The partitions that the last write overwrote or added."""
        return self._current.changed

    def paths(self, slices: Iterable[str] | None = None) -> list[str]:
        """List the current version's data directories, readable by any Parquet reader."""
        if not self.exists:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        folders = self._current.folders
        selected = (
            folders if slices is None else [name for name in slices if name in folders]
        )
        return [f"{self.path}/{folders[name]}" for name in selected]

    def read(self, slices: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        columns = (
            f"`{name}` {data_type}" for name, data_type in self._current.columns.items()
        )
        paths = self.paths(slices)
        return self.spark.read.schema(", ".join(columns)).parquet(*paths)

    def replace(
        self, rows: DataFrame, progress: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Overwrite the whole table and return its new contents."""
        self._publish(rows, {}, progress)
        return self.read()

    def replace_slices(
        self,
        rows: DataFrame,
        slices: Iterable[str],
        progress: Mapping[str, object] | None = None,
    ) -> None:
        """Overwrite the given partitions with ``rows``, which must all belong to them."""
        self.require_same_schema(rows)
        replaced = set(slices)
        kept = {
            name: path
            for name, path in self._current.folders.items()
            if name not in replaced
        }
        self._publish(rows, kept, progress)

    def append(
        self, rows: DataFrame, progress: Mapping[str, object] | None = None
    ) -> None:
        """Append rows to an unpartitioned table without rewriting existing files."""
        self.replace_slices(rows, (), progress)

    def append_compacting(
        self,
        rows: DataFrame,
        progress: Mapping[str, object] | None = None,
        compact: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Append, compacting every 8th batch with the previous 7, every 64th with 63, and so on.

        The directory count and write amplification grow logarithmically with the number of
        batches. ``compact`` may aggregate the rows being compacted.
        """
        batch_count, merge_count = self.version + 1, 0
        while batch_count % _FOLDERS_PER_MERGE == 0:
            batch_count = batch_count // _FOLDERS_PER_MERGE
            merge_count = merge_count + _FOLDERS_PER_MERGE - 1
        to_merge = list(reversed(self._current.folders))[:merge_count]
        output_df = compact(self.read(to_merge).unionByName(rows)) if to_merge else rows
        self.replace_slices(output_df, to_merge, progress)

    def register(self, database: str) -> None:
        """Register the table in the catalog as a view that is refreshed on every commit."""
        self._refresh_view(database)
        if database not in self._views.entries():
            self._views.add_text(database, "")

    def require_same_schema(self, rows: DataFrame) -> None:
        """Raise ``SchemaError`` if the table exists and ``rows`` has different columns or types."""
        if self.exists and dict(rows.dtypes) != self._current.columns:
            raise SchemaError(
                f"{self.name} is stored as {self._current.columns}, not as {dict(rows.dtypes)}"
            )

    def superseded_folders(self) -> list[str]:
        """List directories left by superseded or failed writes. Do not call during a write."""
        active_paths = set(self._current.folders.values())
        write_ids = [
            name
            for name in Folder(self.spark, self.path).entries()
            if name[0] not in "_."
        ]
        all_paths = [
            path
            for write_id in write_ids
            for path in self._slices_in(write_id).values() or [write_id]
        ]
        return [f"{self.path}/{path}" for path in all_paths if path not in active_paths]

    def _latest_version(self) -> _Version:
        manifests = [
            name for name in self._versions.entries() if name.endswith(".json")
        ]
        if not manifests:
            return _Version()
        return _Version(**json.loads(self._versions.read_text(manifests[-1])))

    def _publish(
        self,
        rows: DataFrame,
        kept: Mapping[str, str],
        progress: Mapping[str, object] | None,
    ) -> None:
        written = self._write(rows)
        if conflicts := sorted(written.keys() & kept.keys()):
            raise ValueError(
                f"Rows for {self.name} fall into slices not being replaced: {conflicts}"
            )
        version = _Version(
            number=self._current.number + 1,
            columns=dict(rows.dtypes),
            folders={**kept, **written},
            changed=sorted(written),
            progress=dict(progress or {}),
        )
        self._versions.add_text(
            f"{version.number:010d}.json", json.dumps(asdict(version))
        )
        self._current = version
        for database in self._views.entries():
            if database[0] != "." and self.spark.catalog.databaseExists(database):
                self._refresh_view(database)

    def _refresh_view(self, database: str) -> None:
        columns = ", ".join(f"`{name}`" for name in self._current.columns)
        scans = (f"SELECT {columns} FROM parquet.`{path}`" for path in self.paths())
        nulls = (
            f"CAST(NULL AS {dtype}) `{name}`"
            for name, dtype in self._current.columns.items()
        )
        query = " UNION ALL ".join(scans) or f"SELECT {', '.join(nulls)} LIMIT 0"
        self.spark.sql(f"CREATE OR REPLACE VIEW {database}.`{self.name}` AS {query}")

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Write to a new directory and return each new partition's path relative to the table."""
        partition_cols = []
        if self.layout.slice_by is not None:
            rows = rows.withColumn(_SLICE, self.layout.slice_by)
            partition_cols = [_SLICE]
        if sort_cols := [*partition_cols, *self.layout.cluster_by]:
            # Salt with the source partition id so that rows with equal keys can span several files.
            salted_df = rows.withColumn("_origin", spark_partition_id())
            repartitioned_df = salted_df.repartitionByRange(*sort_cols, "_origin").drop(
                "_origin"
            )
            rows = repartitioned_df.sortWithinPartitions(*sort_cols)
        bloom_options = {
            f"parquet.bloom.filter.enabled#{name}": True
            for name in self.layout.lookup_by
        }
        write_id = uuid.uuid4().hex
        writer = rows.write.options(**bloom_options).option(
            "parquet.bloom.filter.adaptive.enabled", True
        )
        writer.partitionBy(partition_cols).parquet(f"{self.path}/{write_id}")
        return self._slices_in(write_id) if partition_cols else {write_id: write_id}

    def _slices_in(self, write_id: str) -> dict[str, str]:
        prefix = f"{_SLICE}="
        entries = Folder(self.spark, f"{self.path}/{write_id}").entries()
        folders = (entry for entry in entries if entry.startswith(prefix))
        return {
            unquote(folder.removeprefix(prefix)): f"{write_id}/{folder}"
            for folder in folders
        }


def publish_view(rows: DataFrame, name: str) -> DataFrame:
    """Register ``rows`` as a temporary view without materializing it, and return the view."""
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)
