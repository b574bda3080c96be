"""A versioned Parquet table that supports overwrites and upserts with concurrent readers.

Each write goes to a new version directory and is committed by a marker file, so a failed write leaves the
previous version intact. A stream passes its batch id as the version, which makes a replayed batch a no-op.
Only one writer per table is supported at a time.
"""

from collections.abc import Sequence
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from buyerpulse import files
from buyerpulse.operators.relational import keep_last, null_safe_anti_join

_FULL, _CHANGES = "full", "changes"
# Spark estimates the size of key columns from their share of the schema, but long strings can make up most of
# the files and be far larger once decompressed.
MAX_BROADCAST_BYTES = 2**20


class VersionedTable:
    """A merge-on-read table: a full snapshot followed by deltas of inserted or updated rows.

    With a `key`, updates are upserts. After `compact_after` versions, the table is compacted into a new snapshot
    each time the version count doubles, so a row is rewritten about once on average. Without a key, updates are
    append-only. Writes list the earlier versions only when compacting.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        compact_after: int = 32,
        codec: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.compact_after = compact_after
        self.codec = codec
        self._schema: StructType | None = None

    def versions(self) -> dict[int, str]:
        """Return the committed versions in order, each mapped to 'full' or 'changes'."""
        markers = (
            name.split(".")
            for name in files.list_names(self.spark, f"{self.path}/_finished")
        )
        return dict(sorted((int(version), kind) for version, kind in markers))

    def exists(self, before: int | None = None) -> bool:
        """Return whether any version is committed, considering only those earlier than `before` if given."""
        return (
            self.next_version() > 0
            if before is None
            else bool(self._live_versions(before))
        )

    def next_version(self) -> int:
        """Return the next version number. Lists the commit markers only if the last write failed or is in progress."""
        with suppress(Py4JJavaError):
            attempt_path = f"{self.path}/_last_attempt"
            if files.exists(self.spark, attempt_path) and self._kind(
                last := files.read_text(self.spark, attempt_path)
            ):
                return int(last) + 1
        return max(self.versions(), default=-1) + 1

    def latest_folder(self) -> str:
        return self._folder(self.next_version() - 1)

    def superseded_folders(self) -> list[str]:
        """Return the version directories that new readers no longer need, for a retention policy to expire."""
        live_versions = self._live_versions()
        return [
            self._folder(version)
            for version in self.versions()
            if version not in live_versions
        ]

    def note(self) -> str | None:
        """Return the note saved with the latest version, such as its provenance, or None if there is none."""
        path = f"{self.latest_folder()}/_note"
        return (
            files.read_text(self.spark, path)
            if files.exists(self.spark, path)
            else None
        )

    def replace(
        self, df: DataFrame, version: int | None = None, note: str = ""
    ) -> None:
        """Overwrite the table with `df` as a new full snapshot."""
        self._write(df, _FULL, version, note)

    def update(self, df: DataFrame, version: int | None = None, note: str = "") -> None:
        """Upsert `df`, which must have at most one row per key. Other rows are rewritten only during compaction."""
        next_version = self.next_version()
        if not next_version:
            self.replace(df, version, note)
        elif (
            self.key
            and next_version > self.compact_after
            and next_version.bit_count() == 1
        ):
            self.replace(
                null_safe_anti_join(self.read(), df, self.key).unionByName(df),
                version,
                note,
            )
        else:
            self._write(df, _CHANGES, version, note)

    def read(self) -> DataFrame:
        """Return the current table, merging the latest snapshot with any later changes."""
        versions = self._live_versions()
        if not versions:
            raise FileNotFoundError(f"No finished table at {self.path}")
        if len(versions) == 1 or not self.key:
            return self._scan(versions).drop("version")
        changes = self._scan(versions[1:])
        is_small = (
            sum(
                files.size(self.spark, self._folder(version))
                for version in versions[1:]
            )
            <= MAX_BROADCAST_BYTES
        )
        unchanged = null_safe_anti_join(
            self._scan(versions[:1]),
            changes if is_small else changes.hint("merge"),
            self.key,
        )
        latest_changes = (
            keep_last(changes, self.key, ["version"]) if len(versions) > 2 else changes
        )
        return unchanged.unionByName(latest_changes).drop("version")

    def changes(self, version: int) -> DataFrame:
        """Return the rows written in the given version."""
        return self._scan([version]).drop("version")

    def scan(self, before: int | None = None) -> DataFrame:
        """Return rows with their `version`, now or `before` a version. Unlike `read`, may include superseded rows."""
        return self._scan(self._live_versions(before))

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def _kind(self, version: int | str) -> str | None:
        marker = f"{self.path}/_finished/{version}"
        return next(
            (
                kind
                for kind in (_FULL, _CHANGES)
                if files.exists(self.spark, f"{marker}.{kind}")
            ),
            None,
        )

    def _live_versions(self, before: int | None = None) -> list[int]:
        if before is None and self._kind(latest := self.next_version() - 1) == _FULL:
            return [latest]
        kinds = {
            version: kind
            for version, kind in self.versions().items()
            if before is None or version < before
        }
        snapshot_version = max(
            (version for version, kind in kinds.items() if kind == _FULL), default=0
        )
        return [version for version in kinds if version >= snapshot_version]

    def _scan(self, versions: Sequence[int]) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.option("basePath", self.path).parquet(
            *map(self._folder, versions)
        )

    def _write(self, df: DataFrame, kind: str, version: int | None, note: str) -> None:
        if version is None:
            version = self.next_version()
        elif self._kind(version):
            return
        files.write_text(self.spark, f"{self.path}/_last_attempt", str(version))
        df.write.parquet(
            self._folder(version), mode="overwrite", compression=self.codec
        )
        if note:
            files.write_text(self.spark, f"{self._folder(version)}/_note", note)
        files.write_text(self.spark, f"{self.path}/_finished/{version}.{kind}", "")
        self._schema = df.schema
