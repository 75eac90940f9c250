"""Parquet tables with atomic overwrites.

Overwriting a Parquet directory in place deletes the old data before the new data exists. Instead,
each table has two slots, ``a`` and ``b``. Spark writes to the inactive slot, and a small manifest
then switches readers to it. A failed or rejected write leaves the table unchanged, and the next
write reuses the same inactive slot, so no cleanup is needed.

A partitioned table has two slots per partition, so an update rewrites only the affected
partitions and is still published atomically. Each table assumes a single writer at a time.
"""

import json
import re
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, raise_error, when
from pyspark.sql.types import StructType

from cleanmart.operators.rows import literal_rows
from cleanmart.session import apply_job_defaults, freeing_shuffles
from cleanmart.sources.files import list_names, qualify_path, read_text, write_text
from cleanmart.sources.metastore import View, quote_identifier
from cleanmart.sources.scratch import PARQUET_CODEC, new_scratch_folder

Partition = date | int

_SLOT = "_slot"
_WHOLE_TABLE = "*"
_CATALOG = "_catalog"
_PLAIN_NAME = re.compile(r"\w+", re.ASCII)


class TableNotPublished(LookupError):
    """Raised when reading a table that has no published version."""


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version: schema, slot per partition, and free-form properties."""

    version: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    slots: dict[str, str] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class Draft:
    """A staged table version that is not yet visible to readers."""

    table: "Table"
    manifest: Manifest

    def read(self) -> DataFrame:
        """Read the table as it would be after publishing."""
        return self.table.scan(self.manifest)

    def publish(self, **properties: Any) -> None:
        """Make this version visible to readers, committing ``properties`` atomically with it."""
        manifest = replace(
            self.manifest, properties=self.manifest.properties | properties
        )
        location = self.table.manifest_location(manifest.version)
        write_text(self.table.spark, location, json.dumps(asdict(manifest)))
        self.table.point_views(manifest)


@dataclass(frozen=True)
class Table:
    """A Parquet table stored at ``location``, with optional ``views`` in the Spark catalog."""

    spark: SparkSession
    location: str
    views: tuple[View, ...] = ()

    def manifest_location(self, version: int) -> str:
        """Return a manifest path. Versions alternate between two files, so one is always intact."""
        return f"{self.location}/_manifest_{version % 2}.json"

    def manifest(self) -> Manifest:
        """Return the latest published manifest, or an empty one (version 0) if there is none."""
        manifests = [Manifest()]
        for version in (0, 1):
            text = read_text(self.spark, self.manifest_location(version))
            try:
                manifests.append(Manifest(**json.loads(text or "")))
            except json.JSONDecodeError:
                continue  # The manifest is missing or was truncated by a crash.
        return max(manifests, key=lambda manifest: manifest.version)

    def published_manifest(self) -> Manifest:
        """Return the latest published manifest, or raise ``TableNotPublished``."""
        manifest = self.manifest()
        if manifest.version == 0:
            raise TableNotPublished(f"{self.location} has not been published")
        return manifest

    def folder(self, manifest: Manifest) -> str:
        """Return the data directory for one version of an unpartitioned table."""
        return f"{self.location}/{manifest.slots[_WHOLE_TABLE]}"

    def point_views(self, manifest: Manifest) -> None:
        """Update an unpartitioned table's views and their comments to a published version."""
        if _WHOLE_TABLE not in manifest.slots:
            return
        schema = StructType.fromJson(manifest.schema)
        for view in self.views:
            view.define(
                self.spark,
                f"SELECT * FROM parquet.{quote_identifier(self.folder(manifest))}",
                manifest.properties.get("description", ""),
                {field.name: field.metadata.get("comment", "") for field in schema},
            )

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.manifest().version > 0

    def properties(self) -> Mapping[str, Any]:
        """Return the table properties of the published version."""
        return self.manifest().properties

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the published version, optionally pruned to the given partitions."""
        manifest = self.published_manifest()
        if partitions is not None:
            selected = manifest.slots.keys() & map(str, partitions)
            manifest = replace(
                manifest, slots={value: manifest.slots[value] for value in selected}
            )
        return self.scan(manifest)

    def scan(self, manifest: Manifest) -> DataFrame:
        """Read the data referenced by a manifest."""
        schema = StructType.fromJson(manifest.schema)
        if not manifest.slots:
            # limit(0) tells the optimizer the relation is empty, so it can eliminate joins to it.
            return literal_rows(self.spark, [], schema).limit(0)
        reader = self.spark.read.schema(schema)
        if manifest.partition_by is None:
            return reader.parquet(self.folder(manifest))
        paths = [
            f"{self.location}/{_SLOT}={slot}/{manifest.partition_by}={value}"
            for value, slot in sorted(manifest.slots.items())
        ]
        return (
            reader.option("basePath", self.location)
            .parquet(*paths)
            .select(*schema.names)
        )

    def stage(self, df: DataFrame) -> Draft:
        """Stage a full overwrite of the table without publishing it."""
        current = self.manifest()
        # An interrupted publish can leave a view pointing at the slot about to be overwritten.
        self.point_views(current)
        slot = "b" if current.slots.get(_WHOLE_TABLE) == "a" else "a"
        with freeing_shuffles(df.sparkSession):
            df.write.parquet(
                f"{self.location}/{slot}", "overwrite", compression=PARQUET_CODEC
            )
        return self._draft(current, df, None, {_WHOLE_TABLE: slot})

    def stage_partitions(
        self,
        df: DataFrame,
        partition_by: str,
        partitions_to_replace: Collection[Partition] = (),
    ) -> Draft:
        """Stage an overwrite of the partitions present in ``df`` without publishing it.

        Partitions in ``partitions_to_replace`` that receive no rows are dropped; other partitions
        absent from ``df`` are unchanged. Partition values must be non-null dates or integers.
        """
        current = self.manifest()
        if current.slots and current.partition_by != partition_by:
            raise ValueError(f"{self.location} is not partitioned by {partition_by}")
        part_col = col(partition_by).cast("string")
        slot_a_partitions = [
            value for value, slot in current.slots.items() if slot == "a"
        ]
        inactive_slot = (
            when(
                part_col.isNull(),
                raise_error(f"the partition column {partition_by} is null"),
            )
            .when(part_col.isin(slot_a_partitions), "b")
            .otherwise("a")
        )
        observation = Observation()
        writer = (
            df.withColumn(_SLOT, inactive_slot)
            .observe(
                observation,
                collect_set(partition_by).cast("array<string>").alias("values"),
            )
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(_SLOT, partition_by)
        )
        with freeing_shuffles(df.sparkSession):
            writer.parquet(self.location, compression=PARQUET_CODEC)
        replaced = set(map(str, partitions_to_replace))
        slots = {
            value: slot
            for value, slot in current.slots.items()
            if value not in replaced
        }
        for value in observation.get["values"]:
            slots[value] = "b" if current.slots.get(value) == "a" else "a"
        return self._draft(current, df, partition_by, slots)

    def replace(self, df: DataFrame, **properties: Any) -> DataFrame:
        """Atomically overwrite the table with ``df`` and return the stored data."""
        draft = self.stage(df)
        draft.publish(**properties)
        return draft.read()

    def annotate(self, **properties: Any) -> None:
        """Update the table properties without changing the published data."""
        current = self.published_manifest()
        Draft(self, replace(current, version=current.version + 1)).publish(**properties)

    def clear(self) -> None:
        """Truncate the table by publishing an empty version with the same schema and properties."""
        current = self.published_manifest()
        Draft(self, replace(current, version=current.version + 1, slots={})).publish()

    def _draft(
        self,
        current: Manifest,
        df: DataFrame,
        partition_by: str | None,
        slots: dict[str, str],
    ) -> Draft:
        schema = df.schema.jsonValue()
        manifest = Manifest(
            current.version + 1, schema, partition_by, slots, current.properties
        )
        return Draft(self, manifest)


class Warehouse:
    """A directory of tables organized into layers. Uses scratch space if no location is given.

    ``prefixes`` holds the name prefixes of its databases in the Spark catalog, if any.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = apply_job_defaults(spark)
        self.location = qualify_path(spark, location or new_scratch_folder(spark))
        self.prefixes = (read_text(spark, f"{self.location}/{_CATALOG}") or "").split()

    def use_catalog(self, prefix: str) -> None:
        """Persist a database prefix so that each subsequent publish updates the table's view."""
        if not _PLAIN_NAME.fullmatch(prefix):
            raise ValueError(
                f"a prefix has only letters, digits and underscores: {prefix!r}"
            )
        if prefix not in self.prefixes:
            self.prefixes.append(prefix)
            write_text(
                self.spark, f"{self.location}/{_CATALOG}", " ".join(self.prefixes)
            )

    def table(self, layer: str, name: str) -> Table:
        """Return a handle to a table, which need not exist yet."""
        prefixes = self.prefixes if _PLAIN_NAME.fullmatch(layer + name) else []
        views = tuple(View(f"{prefix}_{layer}", name) for prefix in prefixes)
        return Table(self.spark, f"{self.location}/{layer}/{name}", views)

    def published(self, layer: str) -> dict[str, Table]:
        """Return a layer's published tables, keyed by name."""
        names = list_names(self.spark, f"{self.location}/{layer}")
        return {
            name: table for name in names if (table := self.table(layer, name)).exists()
        }

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a published table by its logical name."""
        return self.table(layer, name).read()
