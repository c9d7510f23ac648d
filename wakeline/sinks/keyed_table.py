"""Upserts and deletes on plain Parquet, for clusters without a table format that supports MERGE.

Each commit writes only the changed rows to a new folder; readers take each key from the newest
folder that contains it (merge-on-read). Small folders are compacted periodically. This is only a
sink: streaming operators keep their state in Spark's state store and never look up rows here.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.ordering import get_latest_per_key
from wakeline.settings import MAX_TABLE_FOLDERS
from wakeline.storage import (
    Location,
    read_published_metadata,
    publish_atomically,
    read_published,
)


class _Part(NamedTuple):
    """A folder containing the net changes of versions ``first`` through ``last``."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return "-".join(str(version) for version in self)


class KeyedTable:
    """A versioned table with a primary key. Concurrent writers are not supported."""

    def __init__(self, folder: Location, key: Sequence[str]):
        self.folder = folder
        self.key = list(key)
        self._written_here: set[_Part] = set()
        self._replaced: set[_Part] = set()

    def last_version(self) -> int | None:
        parts = self._parts()
        return parts[-1].last if parts else None

    def note(self) -> dict:
        """Return the commit metadata of the latest version."""
        parts = self._parts()
        return read_published_metadata(self.folder / parts[-1].name) if parts else {}

    def commit(
        self,
        version: int,
        changes_df: DataFrame,
        is_delete: str = "false",
        note: dict | None = None,
    ) -> None:
        """Apply upserts and deletes, at most one per key. Each version is written only once."""
        self._merge_small_folders(
            [part for part in self._parts() if part.last < version]
        )
        metadata_cols = {
            "_deleted": F.expr(is_delete),
            "_version": F.expr(f"{version}L"),
        }
        self._write(
            changes_df.withColumns(metadata_cols), _Part(version, version), note
        )

    def merge(
        self, version: int, upserts_df: DataFrame, note: dict | None = None
    ) -> None:
        """Commit upsert-encoded messages, at most one per key."""
        changes_df = upserts_df.selectExpr("* EXCEPT (kind)", "kind = '-D' AS _deleted")
        self.commit(version, changes_df, "_deleted", note)

    def read(self) -> DataFrame:
        if not (parts := self._parts()):
            raise FileNotFoundError(f"nothing has been committed to {self.folder.path}")
        return self._newest(parts).where("NOT _deleted").drop("_deleted", "_version")

    def _parts(self) -> list[_Part]:
        """List the active parts, oldest first, excluding those superseded by compaction."""
        all_parts = [
            _Part(*map(int, entry.name.split("-"))) for entry in self.folder.entries()
        ]
        active_parts: list[_Part] = []
        for part in sorted(all_parts, key=lambda part: (part.first, -part.last)):
            if not active_parts or part.first > active_parts[-1].last:
                active_parts.append(part)
        return active_parts

    def _newest(self, parts: Sequence[_Part]) -> DataFrame:
        df = read_published(*[self.folder / part.name for part in parts])
        return get_latest_per_key(df, self.key, "_version") if len(parts) > 1 else df

    def _write(self, df: DataFrame, part: _Part, note: dict | None) -> None:
        if publish_atomically(df, self.folder / part.name, note):
            self._written_here.add(part)

    def _merge_small_folders(self, parts: list[_Part]) -> None:
        """Compact the newest folders to keep reads fast.

        An older folder is rewritten only once the newer ones total at least half its size.
        """
        if len(parts) < max(2, MAX_TABLE_FOLDERS.of(self.folder.spark)):
            return
        # Folders superseded by the previous compaction were retained until now for active readers.
        for part in self._replaced & self._written_here:
            (self.folder / part.name).remove()
        self._written_here -= self._replaced

        sizes = [(self.folder / part.name).size() for part in parts]
        start = len(parts) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        compacted_df = self._newest(parts[start:]).where(
            "NOT _deleted" if start == 0 else "true"
        )
        compacted_part = _Part(parts[start].first, parts[-1].last)
        self._write(
            compacted_df,
            compacted_part,
            read_published_metadata(self.folder / parts[-1].name),
        )
        self._replaced = set(parts[start:])
