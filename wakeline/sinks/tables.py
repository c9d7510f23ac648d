"""Parquet tables that are either fully overwritten or appended to with one folder per batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wakeline.storage import (
    Location,
    read_published_metadata,
    publish_atomically,
    read_published,
    read_published_schema,
)


def next_version_location(table: Location) -> Location:
    """Return the next version's location. Earlier versions are retained for active readers."""
    latest_version = max((int(entry.name[1:]) for entry in table.entries()), default=0)
    return table / f"v{latest_version + 1:08d}"


def replace_table(frame: DataFrame, table: Location) -> DataFrame:
    """Write ``frame`` as a new version of the table and return the written data."""
    version_dir = next_version_location(table)
    publish_atomically(frame, version_dir)
    return read_published(version_dir)


def read_current_version(table: Location) -> DataFrame:
    """Read the version written by the last successful ``replace_table`` call."""
    versions = table.entries()
    if not versions:
        raise FileNotFoundError(f"no table has been written to {table.path}")
    return read_published(versions[-1])


class BatchLog:
    """An append-only table with one folder per batch. Appends are idempotent by batch ID."""

    def __init__(self, folder: Location):
        self.folder = folder

    def _batch(self, batch_id: int) -> Location:
        return self.folder / f"batch={batch_id:012d}"

    def append(self, batch_id: int, frame: DataFrame, note: dict | None = None) -> bool:
        """Write a batch. If it already exists, return False without evaluating ``frame``."""
        return publish_atomically(frame, self._batch(batch_id), note)

    def append_missing(self, frame: DataFrame, key: Sequence[str]) -> None:
        """Append a new batch with the rows whose key is not yet in the table."""
        last_batch_id = self.last_batch_id()
        if last_batch_id is None:
            self.append(0, frame)
        else:
            self.append(last_batch_id + 1, frame.join(self.read(), list(key), "anti"))

    def last_batch_id(self) -> int | None:
        batches = self.folder.entries()
        return int(batches[-1].name.partition("=")[2]) if batches else None

    def _before(self, batch_id: int) -> Location | None:
        # Batch IDs rarely skip more than one, and listing a long-lived log on every batch is slow.
        for previous_batch in (self._batch(batch_id - 1), self._batch(batch_id - 2)):
            if previous_batch.exists():
                return previous_batch
        earlier_batches = [
            entry
            for entry in self.folder.entries()
            if entry.name < self._batch(batch_id).name
        ]
        return earlier_batches[-1] if earlier_batches else None

    def note_before(self, batch_id: int) -> dict:
        """Return the metadata of the latest batch before ``batch_id``, or an empty dict."""
        previous_batch = self._before(batch_id)
        return read_published_metadata(previous_batch) if previous_batch else {}

    def batch_before(self, batch_id: int) -> DataFrame | None:
        """Read the latest batch before ``batch_id``, or return None if there is none."""
        previous_batch = self._before(batch_id)
        return read_published(previous_batch) if previous_batch else None

    def batch(self, batch_id: int) -> DataFrame:
        return read_published(self._batch(batch_id))

    def read(self) -> DataFrame:
        """Read all rows, with the batch ID in the ``batch`` partition column."""
        batches = self.folder.entries()
        if not batches:
            raise FileNotFoundError(f"no batch has been written to {self.folder.path}")
        schema = read_published_schema(batches[-1]).add("batch", "long")
        return self.folder.spark.read.schema(schema).parquet(self.folder.path)
