"""Shared storage utilities: work folders, intermediate tables and atomic writes."""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wakeline.settings import SMALL_INPUT_BYTES

# For temporary files. Dictionary encoding saves space but makes writes much slower.
TEMP_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}

_METADATA_FILE = "_about.json"
_NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
_UNKNOWN_SIZE = (1 << 63) - 1


class Location:
    """A file or folder on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        return Location(self.spark, self.uri.rpartition("/")[0])

    @property
    def uri(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._path).isFile()

    def size(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def entries(self) -> list["Location"]:
        """List the folder's entries sorted by name, skipping hidden ones as Spark does."""
        if not self.exists():
            return []
        names = sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return [self / name for name in names if not name.startswith(("_", "."))]

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create the file; an existing one is never overwritten."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: "Location") -> None:
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(
                f"could not publish {target.path}; is another job writing there?"
            )

    def remove(self, at_exit: bool = False) -> None:
        """Delete a folder recursively. Use only on uniquely named folders created by this run."""
        if at_exit:
            self._files.deleteOnExit(self._path)
        else:
            self._files.delete(self._path, True)


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read text from a local path, or from a URI on any file system accessible to the session."""
    if urlparse(path).scheme:
        return Location(spark, path).read_text()
    return Path(path).read_text(encoding="utf-8")


def get_checkpoint_root(spark: SparkSession) -> Location:
    """The folder named by spark.checkpoint.dir. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="wakeline-")
        sc.setCheckpointDir(root)
    return Location(spark, root)


def resolve_work_folder(
    spark: SparkSession, prefix: str, path: str | None = None
) -> Location:
    """Where a job keeps its output and state: ``path``, or a new folder in spark.checkpoint.dir."""
    if path is not None:
        return Location(spark, path)
    return get_checkpoint_root(spark) / f"{prefix}-{uuid.uuid4().hex}"


_scratch_location: ContextVar[Location | None] = ContextVar("scratch", default=None)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables written inside the block."""
    folder = resolve_work_folder(spark, "scratch")
    token = _scratch_location.set(folder)
    try:
        yield
    finally:
        _scratch_location.reset(token)
        folder.remove()


def materialize(df: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Materialize ``df`` to shared storage so it is computed once and survives executor loss.

    The data is kept until the enclosing ``scratch_scope`` exits or, without one, until the
    application ends. It is read back in ``session``, which defaults to the DataFrame's session.
    """
    scratch_folder = _scratch_location.get()
    location = (
        scratch_folder / uuid.uuid4().hex
        if scratch_folder
        else resolve_work_folder(df.sparkSession, "scratch")
    )
    df.write.options(
        **_NO_SUCCESS_FILE_OPTIONS, **(TEMP_WRITE_OPTIONS if scratch_folder else {})
    ).parquet(location.path)
    if not scratch_folder:
        location.remove(at_exit=True)
    return (session or df.sparkSession).read.schema(df.schema).parquet(location.path)


def estimate_input_bytes(df: DataFrame) -> int | None:
    """Return the stored size of the largest input table of ``df``, or None if it is unknown."""
    inputs = df._jdf.queryExecution().analyzed().collectLeaves()
    size = max(
        int(inputs.apply(index).stats().sizeInBytes()) for index in range(inputs.size())
    )
    return size if size < _UNKNOWN_SIZE else None


def is_small(df: DataFrame) -> bool:
    """Return whether every input of ``df`` is known to fit comfortably in a single task."""
    size = estimate_input_bytes(df)
    return size is not None and size <= SMALL_INPUT_BYTES.of(df.sparkSession)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a large derived DataFrame before hot key detection, which scans it repeatedly."""
    return df if is_small(df) else materialize(df)


@contextmanager
def staged(target: Location) -> Iterator[Location]:
    """Yield a hidden staging location that is renamed to ``target`` only if the block succeeds."""
    staging = target.parent / f"_staging-{uuid.uuid4().hex}"
    try:
        yield staging
        staging.rename(target)
    except Exception:
        staging.remove()
        raise


def get_or_create_json(file: Location, default: dict) -> dict:
    """Return the file's parsed JSON, first writing ``default`` if the file does not exist."""
    if not file.exists():
        with staged(file) as staging:
            staging.write_text(json.dumps(default))
    return json.loads(file.read_text())


def publish_atomically(
    df: DataFrame, target: Location, metadata: dict | None = None
) -> bool:
    """Atomically write ``df`` and a small metadata file as one Parquet folder.

    An existing folder is left unchanged, which makes the write idempotent. Returns whether
    this call wrote the folder.
    """
    if target.exists():
        return False
    with staged(target) as staging:
        df.write.options(**_NO_SUCCESS_FILE_OPTIONS).parquet(staging.path)
        manifest = {"schema": df.schema.jsonValue(), "note": metadata or {}}
        (staging / _METADATA_FILE).write_text(json.dumps(manifest))
    return True


def read_published_metadata(folder: Location) -> dict:
    return json.loads((folder / _METADATA_FILE).read_text())["note"]


def read_published_schema(folder: Location) -> StructType:
    return StructType.fromJson(
        json.loads((folder / _METADATA_FILE).read_text())["schema"]
    )


def read_published(*folders: Location) -> DataFrame:
    """Read published folders that share a schema into one DataFrame."""
    latest_folder = folders[-1]
    return latest_folder.spark.read.schema(
        read_published_schema(latest_folder)
    ).parquet(*[f.path for f in folders])
