"""A versioned merge-on-read Parquet table whose write cost is proportional to the update size.

Plain Parquet has no upsert, so each update is appended as a separate delta directory and readers
resolve the current rows. A small manifest lists the directories of each version. Readers see the
previous version until the manifest is committed, so the table stays readable during a write and an
interrupted update does not affect a rerun. Only one writer at a time is supported.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from panelspark.functions.columns import to_aliased_columns, quoted
from panelspark.operators.skew import LookupTable
from panelspark.sources import files

_FEWEST_PARTS_TO_COMPACT = 16
# Row numbers and timestamps make up most of a reading and compress poorly with Spark's default codec.
_COMPRESSION = "zstd"


@dataclass(frozen=True)
class VersionManifest:
    """A version's data directories with their sizes in bytes, oldest first, and writer metadata.

    The first directory holds a full snapshot of the table as of version ``base``.
    """

    number: int = 0
    base: int = 0
    parts: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class VersionedTable:
    """A versioned table stored in ``folder``. It is empty until the first write.

    An upsert replaces all existing rows with the same non-null ``keys``. If ``merge_fn`` is given,
    it instead receives all rows written for the updated keys and returns the ones to keep.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self._keys = list(keys)
        self._settle = merge_fn
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._columns = list(map(quoted, schema.names))
        self._stored = (
            StructType([*schema]).add("_version", "long").add("_cleared", "boolean")
        )
        file_names = files.list_names(spark, f"{folder}/versions")
        self.version = VersionManifest()
        if latest_manifest := max(
            (name for name in file_names if name.endswith(".json")), default=None
        ):
            manifest_json = files.read_text(
                spark, f"{folder}/versions/{latest_manifest}"
            )
            self.version = VersionManifest(**json.loads(manifest_json))

    def read(self) -> DataFrame:
        """Return the current rows. Rows with no updates are not shuffled with the deltas."""
        parts = list(self.version.parts)
        base_df = self._scan(parts[:1]).filter("NOT _cleared").select(self._columns)
        if len(parts) < 2:
            return base_df
        updates_df = self._scan(parts[1:])
        if self._settle is None:
            updated_keys_df = updates_df.groupBy(self._keys).agg(
                *to_aliased_columns(_last="max(_version)")
            )
        else:
            updated_keys_df = updates_df.select(self._keys)
        key_lookup = LookupTable(updated_keys_df, self._keys)
        matched_df, unchanged_df = key_lookup.split(base_df)
        if self._settle is None:
            merged_df = key_lookup.join(updates_df, "inner").filter(
                "_version = _last AND NOT _cleared"
            )
        else:
            merged_df = self._settle(
                matched_df.unionByName(updates_df.select(self._columns))
            )
        return merged_df.select(self._columns).unionByName(unchanged_df)

    def updates_since(self, version_number: int) -> DataFrame | None:
        """Return rows and tombstones appended after ``version_number``, or None if rewritten since."""
        if version_number < self.version.base:
            return None
        newer_parts = list(self.version.parts)[1 + version_number - self.version.base :]
        return self._scan(newer_parts).select(self._columns)

    def overwrite(self, rows: DataFrame, **metadata: Any) -> None:
        """Replace the contents of the table with ``rows``."""
        self._commit(rows.withColumn("_cleared", lit(False)), {}, metadata)

    def upsert(
        self, rows: DataFrame, cleared: DataFrame | None = None, **metadata: Any
    ) -> None:
        """Upsert ``rows``. Existing rows for keys in ``cleared`` are deleted even if not replaced.

        The table is compacted once there are enough deltas and their total size exceeds the base
        snapshot, which amortizes the cost of compaction.
        """
        rows = rows.withColumn("_cleared", lit(False))
        if cleared is not None:
            rows = rows.unionByName(cleared.withColumn("_cleared", lit(True)), True)
        self._commit(rows, self.version.parts, metadata)
        base_size, *delta_sizes = self.version.parts.values()
        if (
            len(delta_sizes) >= _FEWEST_PARTS_TO_COMPACT
            and sum(delta_sizes) > base_size
        ):
            self.compact()

    def compact(self) -> None:
        """Merge the base snapshot and deltas into a single directory to speed up reads."""
        self.overwrite(self.read())

    def unused_folders(self) -> list[str]:
        """List data directories the current version does not reference, for a retention job to delete."""
        all_parts = files.list_names(self.spark, f"{self.folder}/data")
        return [
            f"{self.folder}/data/{name}"
            for name in all_parts
            if name not in self.version.parts
        ]

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self._stored).limit(0)
        paths = [f"{self.folder}/data/{part}" for part in parts]
        return self.spark.read.schema(self._stored).parquet(*paths)

    def _commit(
        self, rows: DataFrame, kept: dict[str, int], metadata: dict[str, Any]
    ) -> None:
        version_number = self.version.number + 1
        part = f"{version_number:010d}-{uuid.uuid4().hex}"
        path = f"{self.folder}/data/{part}"
        versioned_df = rows.select(
            *self._columns,
            *to_aliased_columns(_version=f"{version_number}L"),
            "_cleared",
        )
        versioned_df.write.parquet(path, compression=_COMPRESSION)
        manifest = VersionManifest(
            version_number,
            self.version.base if kept else version_number,
            kept | {part: files.size(self.spark, path)},
            self.version.notes | metadata,
        )
        manifest_path = f"{self.folder}/versions/{version_number:010d}.json"
        files.write_text_atomically(
            self.spark, manifest_path, json.dumps(asdict(manifest))
        )
        self.version = manifest
