"""A directory of Parquet tables with atomic multi-table commits.

Parquet files are immutable, so every write goes to a new subfolder, and a versioned manifest in
`_versions` lists the subfolders that make up each table. Readers use the latest manifest, so a job
that fails before writing its manifest has no visible effect. Files are never overwritten or
deleted. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from tillhouse.functions.dates import year_month
from tillhouse.parallel import map_concurrently
from tillhouse.schema import BIGINT, INT, SMALLINT, struct_of
from tillhouse.session import ensure_required_settings
from tillhouse.sources import files
from tillhouse.sources.scratch import new_scratch_folder

logger = logging.getLogger(__name__)

DELETED = "deleted"
MONTH = "month"
ID_RANGE = "id_range"

# Width and maximum count of id-range partitions. Ranges wrap around, which bounds the number of
# partitions even for sparse ids. Both constants are part of the storage format.
IDS_PER_RANGE = 1 << 22
MAX_RANGES = 1 << 16

# Tiered compaction merges this many folders of one tier into a single folder of the next. This
# keeps the folder count low under streaming writes while rewriting each row only a few times.
FOLDERS_PER_MERGE = 8

_LAYOUT_FIELDS = ("monthly_by", "sorted_by", "ranged_by")
_VERSIONS_FOLDER = "_versions"
_INTEGER_TYPES = (SMALLINT, INT, BIGINT)


@dataclass(frozen=True)
class Create:
    """Create an empty table from a DDL schema string."""

    table: str
    columns: str


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with `rows`.

    Attributes:
        monthly_by: date column used to partition the table by month.
        sorted_by: columns to sort by, so that range filters can skip most files.
        ranged_by: id column used to partition the table by id range.
        months: overwrite only these partitions (e.g. 202305) of a month-partitioned table.
    """

    table: str
    rows: DataFrame
    monthly_by: str | None = None
    sorted_by: Sequence[str] = ()
    ranged_by: str | None = None
    months: Sequence[int] | None = None


@dataclass(frozen=True)
class Append:
    """Append `rows` to the table."""

    table: str
    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Insert or update `rows` by key without rewriting the rest of the table.

    Keys must be unique and non-null. A row whose optional `deleted` column is true is a tombstone.
    """

    table: str
    rows: DataFrame
    key: Sequence[str]

    @classmethod
    def superseding(
        cls, table: str, old: DataFrame, new: DataFrame, key: Sequence[str]
    ) -> Upsert:
        """Build an upsert that writes `new` and deletes the keys in `old` that are missing from it."""
        tombstones_df = old.join(new, list(key), "left_anti").withColumn(
            DELETED, F.lit(True)
        )
        return cls(table, new.unionByName(tombstones_df, allowMissingColumns=True), key)


Write = Create | Replace | Append | Upsert

# Maps each subfolder, oldest first, to the number of appends or upserts it contains.
_Folders = Mapping[str, int]


@dataclass(frozen=True)
class _ManifestEntry:
    """Manifest metadata for one table. `patches` override `parts`; later patches take precedence.

    A month listed in `rewritten` is read from its mapped folder instead of from `parts`.
    """

    schema: dict
    parts: _Folders = field(default_factory=dict)
    patches: _Folders = field(default_factory=dict)
    key: Sequence[str] = ()
    monthly_by: str | None = None
    sorted_by: Sequence[str] = ()
    ranged_by: str | None = None
    rewritten: Mapping[str, str] = field(default_factory=dict)

    @property
    def struct(self) -> StructType:
        return StructType.fromJson(self.schema)

    @property
    def partitions(self) -> dict[str, Column]:
        """The table's partition expressions, keyed by partition column name."""
        month_partition = (
            {MONTH: year_month(self.monthly_by)} if self.monthly_by else {}
        )
        return month_partition | (
            {ID_RANGE: _id_range(self.ranged_by)} if self.ranged_by else {}
        )


class Store:
    """A snapshot of the tables under `root`, as of this instance's last open, refresh or commit.

    Attributes:
        owner: the job type that writes to this store. Other job types are rejected because they
            would leave the tables inconsistent.
        notes: small metadata values committed together with the tables.
        generation: the version at which the store was last rebuilt from scratch.
    """

    def __init__(
        self, spark: SparkSession, root: str, owner: str | None = None
    ) -> None:
        self.spark = ensure_required_settings(spark)
        self.root = str(root)
        self.owner = owner
        self.refresh()
        if owner and owner != self.owner:
            raise ValueError(
                f"{root} holds the output of '{self.owner}', not of '{owner}'"
            )

    @classmethod
    def for_job(cls, spark: SparkSession, out_dir: str | None, owner: str) -> Store:
        """Open a job's store at `out_dir`, or a temporary one that lasts until the application ends."""
        return cls(spark, out_dir or new_scratch_folder(spark, owner), owner)

    def __contains__(self, table: str) -> bool:
        return table in self._entries

    @property
    def tables(self) -> list[str]:
        return sorted(self._entries)

    def columns(self, table: str) -> list[str]:
        return self._entries[table].struct.names

    def folders(self, table: str) -> list[str]:
        """Return the table's current folders, excluding those used only by older versions."""
        entry = self._entries[table]
        names = dict.fromkeys([*entry.parts, *entry.rewritten.values(), *entry.patches])
        return [files.join(self.root, name) for name in names]

    def read(
        self,
        table: str,
        keys_df: DataFrame | None = None,
        between: tuple[date, date] | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table, merging in any patches.

        Args:
            keys_df: read only rows matching these keys, whose columns no upsert may change. The
                filter runs before patches are merged, so a small key set avoids shuffling the
                table. Id-range partitions that contain none of the keys are pruned.
            between: inclusive date range to read from a month-partitioned table. Partitions
                outside the range are pruned.
            near: prunes partitions like `keys_df` but skips the join, so unmatched rows may remain.
        """
        if table not in self:
            raise KeyError(f"{self.root} has no table '{table}'")
        entry = self._entries[table]
        month_filter = between and F.col(MONTH).between(
            *[year_month(F.lit(day)) for day in between]
        )
        base_df = self._read_parts(
            entry, entry.parts, month_filter, near if keys_df is None else keys_df
        )
        df = _filter_by_keys(base_df, keys_df)
        if entry.patches:
            patches_df = _filter_by_keys(
                self._scan(entry.struct, entry.patches), keys_df
            )
            unchanged_df = df.join(patches_df, list(entry.key), "left_anti").select(
                df.columns
            )
            latest_df = self._read_patches(entry, entry.patches, keys_df)
            df = unchanged_df.union(
                latest_df.filter(f"{DELETED} IS NOT TRUE").drop(DELETED)
            )
        return df.filter(F.col(entry.monthly_by).between(*between)) if between else df

    def read_months(self, table: str, months: Sequence[int]) -> DataFrame:
        """Read the given months (e.g. 202305) of a month-partitioned table that has no upserts."""
        entry = self._entries[table]
        return self._read_parts(entry, entry.parts, F.col(MONTH).isin(months))

    def refresh(self) -> None:
        """Load the latest committed version, discarding any staged writes."""
        manifest = self._newest_manifest()
        self.version: int = manifest.get("version", 0)
        self.generation: int = manifest.get("generation", 0)
        self.notes: dict = manifest.get("notes", {})
        self.owner = manifest.get("owner", self.owner)
        tables = manifest.get("tables", {})
        self._entries = {
            name: _ManifestEntry(**entry) for name, entry in tables.items()
        }

    def clear(self) -> None:
        """Reset the store so that the next version contains only subsequent writes."""
        self._entries, self.notes, self.generation = {}, {}, self.version + 1

    def stage(self, *writes: Write) -> None:
        """Run the writes concurrently. They are visible only to this instance until committed."""
        tables = [write.table for write in writes]
        if len(set(tables)) < len(tables):
            raise ValueError(
                f"writes that run together need different tables, got {tables}"
            )
        staged_entries = map_concurrently(self.spark, self._write, writes)
        self._entries = {**self._entries, **dict(zip(tables, staged_entries))}

    def commit(self, *writes: Write, **notes: object) -> None:
        """Run the writes and commit them atomically, along with any staged writes and `notes`."""
        self.stage(*writes)
        manifest = {
            "version": self.version + 1,
            "generation": self.generation,
            "owner": self.owner,
            "notes": {**self.notes, **notes},
            "tables": {name: asdict(entry) for name, entry in self._entries.items()},
        }
        filename = f"{manifest['version']:012d}.json"
        files.create_text(
            self.spark,
            files.join(self.root, _VERSIONS_FOLDER),
            filename,
            json.dumps(manifest),
        )
        self.version, self.notes = manifest["version"], manifest["notes"]
        logger.info("published version %d of %s", self.version, self.root)

    def compact(self) -> None:
        """Compact each fragmented table into a single folder for faster reads."""
        rewrites = [
            Replace(
                name,
                self.read(name),
                entry.monthly_by,
                entry.sorted_by,
                entry.ranged_by,
            )
            for name, entry in self._entries.items()
            if entry.patches or len(self.folders(name)) > 1
        ]
        if rewrites:
            self.commit(*rewrites)

    def _newest_manifest(self) -> dict:
        folder = files.join(self.root, _VERSIONS_FOLDER)
        filename = files.last_name(self.spark, folder, "[0-9]*.json")
        return (
            json.loads(files.read_text(self.spark, files.join(folder, filename)))
            if filename
            else {}
        )

    def _scan(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        if paths := [files.join(self.root, folder) for folder in folders]:
            return self.spark.read.schema(schema).parquet(*paths)
        null_columns = [
            F.lit(None).cast(column.dataType).alias(column.name) for column in schema
        ]
        return self.spark.range(1).filter(F.lit(False)).select(null_columns)

    def _read_parts(
        self,
        entry: _ManifestEntry,
        folders: Iterable[str],
        months: Column | None = None,
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        partitions = entry.partitions
        if not partitions:
            return self._scan(entry.struct, folders)
        schema = StructType(
            [*entry.struct, *struct_of(**dict.fromkeys(partitions, INT))]
        )
        df = reduce(
            DataFrame.union, [self._scan(schema, [folder]) for folder in folders]
        )
        if entry.rewritten:
            df = df.filter(
                ~F.col(MONTH).isin(*map(int, entry.rewritten)).eqNullSafe(True)
            )
        for folder in set(entry.rewritten.values()):
            folder_months = [
                int(month)
                for month, location in entry.rewritten.items()
                if location == folder
            ]
            df = df.union(
                self._scan(schema, [folder]).filter(F.col(MONTH).isin(folder_months))
            )
        if months is not None:
            df = df.filter(months)
        has_range_key = keys_df is not None and entry.ranged_by in keys_df.columns
        if has_range_key and any(
            self._passes_first_range(entry, folder) for folder in folders
        ):
            id_ranges = keys_df.agg(F.collect_set(partitions[ID_RANGE])).first()[0]
            df = df.filter(F.col(ID_RANGE).isin(id_ranges))
        return df.drop(*partitions)

    def _passes_first_range(self, entry: _ManifestEntry, folder: str) -> bool:
        """Check for id-range partitions above 0. Without any, pruning is not worth a Spark job."""
        pattern = "*/" * bool(entry.monthly_by) + f"{ID_RANGE}=[1-9]*"
        return (
            files.last_name(self.spark, files.join(self.root, folder), pattern)
            is not None
        )

    def _read_patches(
        self,
        entry: _ManifestEntry,
        folders: Iterable[str],
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return the latest patch row for each key, including tombstones."""
        schema = entry.struct.add(DELETED, BooleanType())
        patch_dfs = [
            _filter_by_keys(self._scan(schema, [folder]), keys_df) for folder in folders
        ]
        if len(patch_dfs) == 1:
            return patch_dfs[0]
        indexed_dfs = [
            df.withColumn("_place", F.lit(index)) for index, df in enumerate(patch_dfs)
        ]
        value_columns = [name for name in schema.names if name not in entry.key]
        return (
            reduce(DataFrame.union, indexed_dfs)
            .groupBy(*entry.key)
            .agg(F.max_by(F.struct(*value_columns), "_place").alias("_newest"))
            .select(*entry.key, "_newest.*")
            .select(schema.names)
        )

    def _write(self, write: Write) -> _ManifestEntry:
        if isinstance(write, Create):
            return _ManifestEntry(StructType.fromDDL(write.columns).jsonValue())
        entry = _ManifestEntry(write.rows.drop(DELETED).schema.jsonValue())
        if isinstance(write, Replace) and write.months is None:
            entry = replace(
                entry, **{name: getattr(write, name) for name in _LAYOUT_FIELDS}
            )
            return replace(entry, parts={self._save(write.table, write.rows, entry): 0})

        entry = self._entries.get(write.table, entry)
        entry = replace(entry, schema=_evolve_schema(entry.struct, write).jsonValue())
        if isinstance(write, Replace):
            folder = self._save(write.table, write.rows, entry)
            folder_by_month = dict.fromkeys(map(str, write.months), folder)
            return replace(entry, rewritten={**entry.rewritten, **folder_by_month})
        if isinstance(write, Upsert):
            entry = replace(entry, key=write.key)
        if entry.key:
            save = partial(self._save, write.table)
            read = partial(self._read_patches, entry)
            return replace(
                entry,
                patches=_append_and_compact(entry.patches, write.rows, save, read),
            )
        save = partial(self._save, write.table, like=entry)
        read = partial(self._read_parts, entry)
        return replace(
            entry, parts=_append_and_compact(entry.parts, write.rows, save, read)
        )

    def _save(
        self, table: str, df: DataFrame, like: _ManifestEntry | None = None
    ) -> str:
        """Write `df` to a new subfolder, using the partitioning or sort order of `like` if given."""
        writer = df.write
        if like and (partitions := like.partitions):
            # Rebalancing gives a small partition one file and splits a large one over many tasks.
            rebalanced_df = df.withColumns(partitions).hint("rebalance", *partitions)
            writer = rebalanced_df.write.partitionBy(*partitions)
        elif like and like.sorted_by:
            writer = df.orderBy(*like.sorted_by).write
        folder = files.join(table, f"v{self.version + 1}-{uuid4().hex}")
        writer.parquet(files.join(self.root, folder))
        return folder


def _id_range(column: str) -> Column:
    return F.expr(f"int(pmod(coalesce({column}, 0) div {IDS_PER_RANGE}, {MAX_RANGES}))")


def _filter_by_keys(df: DataFrame, keys_df: DataFrame | None) -> DataFrame:
    return (
        df
        if keys_df is None
        else df.join(keys_df, keys_df.columns, "left_semi").select(df.columns)
    )


def _append_and_compact(
    folders: _Folders,
    df: DataFrame,
    save: Callable[[DataFrame], str],
    read: Callable[[list[str]], DataFrame],
) -> _Folders:
    """Write `df` to a new folder, compact any full tiers and return the updated folders."""
    folders = {**folders, save(df): 1}
    while True:
        candidates = list(folders)[-FOLDERS_PER_MERGE:]
        if [folders[name] for name in candidates] != [
            folders[candidates[0]]
        ] * FOLDERS_PER_MERGE:
            return folders
        merged_folder = save(read(candidates))
        folders[merged_folder] = sum(folders.pop(name) for name in candidates)


def _evolve_schema(
    stored_schema: StructType, write: Replace | Append | Upsert
) -> StructType:
    """Return the table's schema after a write. Integer type widening is the only change allowed."""
    incoming_types = {column.name: column.dataType for column in write.rows.schema}
    merged_types = {}
    for column in stored_schema:
        if column.name not in incoming_types:
            raise ValueError(
                f"rows for '{write.table}' lack the column '{column.name}'"
            )
        old = column.dataType
        new = incoming_types[column.name]
        if old in _INTEGER_TYPES and new in _INTEGER_TYPES:
            old = max(old, new, key=_INTEGER_TYPES.index)
        elif old.simpleString() != new.simpleString():
            raise ValueError(
                f"'{write.table}.{column.name}' is {old.simpleString()}, not {new.simpleString()}"
            )
        merged_types[column.name] = old
    if extra_columns := sorted(incoming_types.keys() - {*stored_schema.names, DELETED}):
        raise ValueError(f"'{write.table}' has no columns {extra_columns}")
    return struct_of(**merged_types)
