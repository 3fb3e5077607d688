"""Versioned tables with atomic commits, so an interrupted job never exposes a partial write.

Spark's overwrite mode deletes the old files before the new ones exist. Here every write goes to a new directory
and becomes visible only once its empty commit marker exists:

    <root>/rows/version=7/    the rows written by version 7
    <root>/keys/version=7/    the keys or partitions it replaces, if specified separately from the rows
    <root>/commits/7.replace  the commit marker, with the write type as its suffix
    <root>/index/version=7/   an index of the keys it may contain, complete once <root>/indexed/7 exists
    <root>/emptied/3.7        marks version 3 as fully superseded as of version 7, so readers skip it

Files are never modified, renamed or deleted. A dataset supports a single writer and any number of concurrent readers.
"""

from collections.abc import Callable, Collection, Hashable
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stationflow.operators.joins import skew_join, sparse_join
from stationflow.runtime import run_concurrently
from stationflow.schemas import column_types
from stationflow.sources import filesystem
from stationflow.sources.formats import Format, Parquet, no_rows
from stationflow.sources.streams import MAX_FILE_AGE

SEED = "seed"
FULL = "full"
APPEND = "append"
UPSERT = "upsert"
REPLACE = "replace"
PIECES = "pieces"

MAX_CHANGES = 100

# Spark is left to broadcast replaced-key lists up to this size on disk; larger ones are measured before the join.
SHORT_LIST_BYTES = 64 * 1024


@dataclass(frozen=True)
class SeedSource:
    """A dataset's read-only initial data: a file or directory, usually produced by external tools."""

    path: str
    format: Format
    file_pattern: str = "*"

    def create(self, rows: DataFrame) -> None:
        """Write the seed files, which must not exist yet."""
        self.format.save(rows, self.path)


@dataclass(frozen=True)
class PartitionSpec:
    """Logical partitions of keys, each replaceable as a unit. `of_key` derives the partition columns in `schema`."""

    schema: str
    of_key: Callable[[], list[Column]]


@dataclass(frozen=True)
class Dataset:
    """A versioned table under `root`. Rows with the same `key`, which is never null, are replaced together.

    Every change adds a directory that readers must scan, so the table is compacted automatically after `max_changes`.
    If `as_of` is set, reads ignore commits after that version.
    """

    spark: SparkSession
    root: str
    format: Format
    key: tuple[str, ...] = ()
    seed: SeedSource | None = None
    max_changes: int | None = MAX_CHANGES
    as_of: int | None = None
    pieces: PartitionSpec | None = None

    def exists(self) -> bool:
        """Return whether the dataset has seed files or a commit, even an empty one."""
        return bool(self._commits()) or self._has_seed()

    def require(self) -> DataFrame:
        """Return the current rows, or raise `FileNotFoundError` if the dataset does not exist."""
        if not self.exists():
            locations = f"{self.root} or {self.seed.path}" if self.seed else self.root
            raise FileNotFoundError(f"Nothing is stored at {locations}")
        return self.read()

    def read(self, **partition_filters: Collection) -> DataFrame:
        """Return a snapshot of the current rows, isolated from later writes and empty if nothing is stored.

        If the last full write was partitioned by a column in `partition_filters`, its other partitions are pruned.
        """
        commits = self._commits()
        base_df = self._base(self._live(commits))
        for name in partition_filters.keys() & set(base_df.columns):
            base_df = base_df.filter(col(name).isin(*partition_filters[name]))
        return self._apply(base_df, commits)

    def pinned(self) -> Self:
        """Return this dataset pinned to its latest commit, for consistency across multiple reads."""
        return replace(self, as_of=max(self._commits(), default=0))

    def stamp(self) -> Hashable:
        """Return a fingerprint that changes on every commit and whenever an external tool rewrites the seed."""
        seed_signatures = self._has_seed() and filesystem.get_file_signatures(
            self.spark, self.seed.path
        )
        return max(self._commits(), default=0), seed_signatures

    def changes_since(self, version: int) -> tuple[DataFrame, DataFrame] | None:
        """Return keys replaced and live rows written since `version`, or None after a full or partition overwrite."""
        commits = {
            number: kind for number, kind in self._commits().items() if number > version
        }
        if FULL in commits.values() or PIECES in commits.values():
            return None
        replaced_df = self._replaced_keys(commits)
        keys = (
            no_rows(self.spark, self._key_format.schema)
            if replaced_df is None
            else replaced_df.select(*self.key)
        )
        return keys, self._apply(no_rows(self.spark, self.format.schema), commits)

    def with_columns(self, columns: str) -> Self:
        """Return this dataset with `columns` (e.g. "town string") added to its schema. Missing columns read as null."""

        def extend_schema(file_format: Format) -> Format:
            return (
                replace(file_format, schema=f"{file_format.schema}, {columns}")
                if columns
                else file_format
            )

        seed = self.seed and replace(self.seed, format=extend_schema(self.seed.format))
        return replace(self, format=extend_schema(self.format), seed=seed)

    def overwrite(
        self,
        rows: DataFrame,
        layout: Format | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the whole table.

        `layout` can partition this version, including by extra columns of `rows`. `verify` receives the
        written rows and can raise to abort the commit.
        """
        version = self._next_version()
        if layout:
            layout.save(rows, self._folder("rows", version))
        else:
            self.format.save(rows.select(*self._columns), self._folder("rows", version))
        if verify:
            verify(self._base({version: FULL}).select(*self._columns))
        self._commit(version, FULL)

    def append(self, rows: DataFrame) -> None:
        """Append rows to the table."""
        self._write_change(rows, APPEND)

    def upsert(self, rows: DataFrame) -> None:
        """Insert rows, replacing any stored rows with the same keys. This is idempotent."""
        self._write_change(rows, UPSERT)

    def replace(self, keys: DataFrame, rows: DataFrame) -> None:
        """Delete all stored rows matching `keys` and insert `rows`, whose keys must be a subset of `keys`.

        Only keys that already have rows are recorded. Most keys are new, so the list stays small enough for readers
        to broadcast it instead of shuffling the table. Existing keys are found through an index, not a table scan.
        Readers skip a version once all its keys are replaced, so a rerun does not slow down reads.
        """
        self._write_change(rows, REPLACE, keys)

    def replace_pieces(self, pieces: DataFrame, rows: DataFrame) -> None:
        """Overwrite the partitions in `pieces` with `rows`, which must belong to them. No row keys are recorded."""
        if self.pieces is None:
            raise ValueError(f"{self.root} is not divided into pieces")
        self._write_change(
            rows, PIECES, pieces=pieces.select(*column_types(self.pieces.schema))
        )

    def remove(self, keys: DataFrame) -> None:
        """Delete all stored rows matching `keys`. Only the keys are written, as tombstones."""
        self.replace(keys, no_rows(self.spark, self.format.schema))

    def watch(self) -> DataFrame:
        """Return an empty stream that triggers a micro-batch whenever a write is committed."""
        filesystem.create_folder(self.spark, f"{self.root}/commits")
        return self.spark.readStream.option("maxFileAge", MAX_FILE_AGE).text(
            f"{self.root}/commits"
        )

    def compact(self) -> None:
        """Merge all changes into a single version that can be read without a join."""
        self.overwrite(self.read())

    def unused_paths(self) -> list[str]:
        """List paths from superseded and uncommitted writes, for a retention policy to delete while no job runs."""
        commits = self._commits()
        live_versions = self._live(commits)
        in_use = {
            "commits": {f"{version}.{kind}" for version, kind in commits.items()},
            "emptied": {
                f"{version}.{emptied_in}"
                for version, emptied_in in self._emptied(commits).items()
            },
            "indexed": set(map(str, live_versions)),
            "index": {f"version={version}" for version in live_versions},
            "keys": {f"version={version}" for version in commits},
            "rows": {f"version={version}" for version in live_versions},
        }
        return [
            f"{self.root}/{subdir}/{name}"
            for subdir, used_names in in_use.items()
            for name in sorted(
                filesystem.list_child_names(self.spark, f"{self.root}/{subdir}")
            )
            if name not in used_names
        ]

    @property
    def _columns(self) -> dict[str, str]:
        return column_types(self.format.schema)

    @property
    def _key_format(self) -> Parquet:
        return Parquet(", ".join(f"{name} {self._columns[name]}" for name in self.key))

    def _folder(self, subdir: str, version: int) -> str:
        return f"{self.root}/{subdir}/version={version}"

    def _has_seed(self) -> bool:
        return self.seed is not None and filesystem.exists(self.spark, self.seed.path)

    def _commits(self) -> dict[int, str]:
        """Map each committed version to its write type, starting at the last full write."""
        markers = [
            name.split(".")
            for name in filesystem.list_child_names(self.spark, f"{self.root}/commits")
        ]
        kinds = {
            int(version): kind
            for version, kind in markers
            if self.as_of is None or int(version) <= self.as_of
        }
        base_version = max(
            (version for version, kind in kinds.items() if kind == FULL), default=0
        )
        return {
            version: kinds[version]
            for version in sorted(kinds)
            if version >= base_version
        }

    def _emptied(self, commits: dict[int, str]) -> dict[int, int]:
        """Map each version fully superseded by one of `commits` to that commit's version."""
        markers = [
            name.split(".")
            for name in filesystem.list_child_names(self.spark, f"{self.root}/emptied")
        ]
        return {
            int(version): int(emptied_in)
            for version, emptied_in in markers
            if int(emptied_in) in commits
        }

    def _live(self, commits: dict[int, str]) -> dict[int, str]:
        """Map each version that readers must scan to its write type. The seed is version 0."""
        versions = commits if FULL in commits.values() else {0: SEED} | commits
        emptied = self._emptied(commits)
        return {
            version: kind
            for version, kind in versions.items()
            if version not in emptied
        }

    def _base(self, versions: dict[int, str]) -> DataFrame:
        if FULL in versions.values():
            return self.format.load(
                self.spark.read, [self._folder("rows", min(versions))]
            )
        if SEED in versions.values() and self._has_seed():
            reader = self.spark.read.option("pathGlobFilter", self.seed.file_pattern)
            return self.seed.format.load(reader, [self.seed.path])
        return no_rows(self.spark, self.format.schema)

    def _apply(self, base_df: DataFrame, commits: dict[int, str]) -> DataFrame:
        """Apply the incremental changes in `commits` to `base_df`."""
        rows = base_df.select(*self._columns)
        delta_versions = [
            version
            for version, kind in self._live(commits).items()
            if kind not in (SEED, FULL)
        ]
        if not delta_versions:
            return rows
        delta_df = self._load(self.format, "rows", delta_versions).select(
            *self._columns, "version"
        )
        return self._current(
            rows.withColumn("version", lit(0)).union(delta_df), commits
        ).select(*self._columns)

    def _current(self, rows: DataFrame, commits: dict[int, str]) -> DataFrame:
        """Filter out rows whose key or partition was replaced by one of `commits` after their `version`."""
        if (replaced_df := self._replaced_keys(commits)) is not None:
            rows = self._without(
                rows,
                replaced_df,
                [version for version in commits if commits[version] == REPLACE],
            )
        if versions := [version for version in commits if commits[version] == PIECES]:
            aliases = {
                name: f"piece_{name}" for name in column_types(self.pieces.schema)
            }
            tombstones_df = self._load(
                Parquet(self.pieces.schema), "keys", versions
            ).withColumnsRenamed(aliases)
            replaced_df = tombstones_df.groupBy(*aliases.values()).agg(
                F.max("version").alias("replaced_in")
            )
            rows = self._without(
                rows.withColumns(dict(zip(aliases.values(), self.pieces.of_key()))),
                replaced_df,
                versions,
            )
        return rows

    def _without(
        self, rows: DataFrame, replaced_df: DataFrame, key_versions: list[int]
    ) -> DataFrame:
        """Filter out rows older than their entry in `replaced_df`. A large key list does not shuffle unmatched rows."""
        n_bytes = sum(
            filesystem.get_folder_size(self.spark, self._folder("keys", version))
            for version in key_versions
        )
        join = skew_join if n_bytes <= SHORT_LIST_BYTES else sparse_join
        joined_df = join(
            rows, replaced_df, replaced_df.drop("replaced_in").columns, "left"
        )
        return joined_df.filter("version >= coalesce(replaced_in, 0)").drop(
            "replaced_in"
        )

    def _stored_keys(self) -> DataFrame:
        """Return the keys each live `version` may contain. Unindexed versions are scanned once to build their index."""
        live = self._live(self._commits())
        indexed = filesystem.list_child_names(self.spark, f"{self.root}/indexed")
        for version in sorted(live.keys() - set(map(int, indexed))):
            is_base = live[version] in (SEED, FULL)
            self._index(
                version,
                (
                    self._base(live)
                    if is_base
                    else self._load(self.format, "rows", [version])
                ),
            )
        return self._load(self._key_format, "index", list(live)).select(
            *self.key, "version"
        )

    def _mark_emptied(self, remaining_keys: DataFrame, emptied_in: int) -> None:
        """Mark versions with no remaining live keys as empty. The markers take effect once `emptied_in` is committed.

        Upserts are exempt because their rows also record the keys they replaced; the seed, because it is external.
        """
        commits = self._commits()
        nonempty = {
            row.version
            for row in self._current(remaining_keys, commits)
            .select("version")
            .distinct()
            .collect()
        }
        for version, kind in self._live(commits).items():
            if version not in nonempty and kind not in (SEED, UPSERT):
                filesystem.create_marker(
                    self.spark, f"{self.root}/emptied/{version}.{emptied_in}"
                )

    def _index(self, version: int, keys: DataFrame) -> None:
        # Appending is safe: keys left over from an interrupted attempt are harmless.
        keys.select(*self.key).distinct().write.parquet(
            self._folder("index", version), mode="append"
        )
        filesystem.create_marker(self.spark, f"{self.root}/indexed/{version}")

    def _load(self, file_format: Format, subdir: str, versions: list[int]) -> DataFrame:
        """Load the given versions in a single scan, with `version` as a column."""
        reader = self.spark.read.option("basePath", f"{self.root}/{subdir}")
        rows = file_format.load(
            reader, [self._folder(subdir, version) for version in versions]
        )
        return rows if "version" in rows.columns else rows.withColumn("version", lit(0))

    def _replaced_keys(self, commits: dict[int, str]) -> DataFrame | None:
        """Return each replaced key, with the latest version that replaced it as `replaced_in`."""
        key_dfs = []
        for kind, file_format, subdir in (
            (UPSERT, self.format, "rows"),
            (REPLACE, self._key_format, "keys"),
        ):
            if versions := [version for version in commits if commits[version] == kind]:
                key_dfs.append(
                    self._load(file_format, subdir, versions).select(
                        *self.key, "version"
                    )
                )
        if not key_dfs:
            return None
        return (
            reduce(DataFrame.union, key_dfs)
            .groupBy(*self.key)
            .agg(F.max("version").alias("replaced_in"))
        )

    def _next_version(self) -> int:
        """Return a version number not used by any write, committed or not."""
        listings = [
            filesystem.list_child_names(self.spark, f"{self.root}/{subdir}")
            for subdir in ("rows", "keys", "index")
        ]
        used_versions = [
            int(name.removeprefix("version=")) for names in listings for name in names
        ]
        return max(used_versions, default=0) + 1

    def _write_change(
        self,
        rows: DataFrame,
        kind: str,
        keys: DataFrame | None = None,
        pieces: DataFrame | None = None,
    ) -> None:
        if kind != APPEND and not self.key:
            raise ValueError(f"{self.root} has no key by which rows could be replaced")
        kind = kind if self.exists() else FULL
        version = self._next_version()
        writes = [
            lambda: self.format.save(
                rows.select(*self._columns), self._folder("rows", version)
            )
        ]
        if keys is not None:
            writes.append(lambda: self._index(version, keys))
        if kind == PIECES:
            writes.append(
                lambda: Parquet(self.pieces.schema).save(
                    pieces, self._folder("keys", version)
                )
            )
        if kind == REPLACE:
            keys_df = keys.select(*self.key).distinct()
            index_df = self._stored_keys()
            # Keep the index on the left so only the incoming keys can be broadcast; the index grows with every write.
            matched_df = (
                index_df.join(keys_df, list(self.key), "left_semi")
                .select(*self.key)
                .distinct()
            )
            writes.append(
                lambda: self._key_format.save(matched_df, self._folder("keys", version))
            )
            writes.append(
                lambda: self._mark_emptied(
                    index_df.join(keys_df, list(self.key), "left_anti"), version
                )
            )
            # Reserve the version before any marker references it, so no later write inherits a failed write's markers.
            filesystem.create_folder(self.spark, self._folder("index", version))
        run_concurrently(self.spark, *writes)
        self._commit(version, kind)
        if self.max_changes is not None and len(self._commits()) > self.max_changes:
            self.compact()

    def _commit(self, version: int, kind: str) -> None:
        filesystem.create_marker(self.spark, f"{self.root}/commits/{version}.{kind}")
