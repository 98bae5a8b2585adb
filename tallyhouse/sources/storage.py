"""Folder operations and scratch space, backed by Spark's Hadoop file system."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Folder:
    """A folder in shared storage. Handles only paths and small metadata files, never bulk data."""

    def __init__(self, spark: SparkSession, location: str):
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._as_path(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(path).toString()

    def _path(self, name: str):
        return self._as_path(f"{self.uri}/{name}")

    def exists(self) -> bool:
        """Return whether this location exists and is a directory."""
        return self._files.isDirectory(self._path(""))

    def is_file(self) -> bool:
        """Return whether this location exists and is a file."""
        return self._files.isFile(self._path(""))

    def size_bytes(self) -> int:
        """Return the size of the file, or the total size of all files in the folder."""
        return self._files.getContentSummary(self._path("")).getLength()

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder with the given name exists."""
        return self._files.exists(self._path(name))

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries that match a glob pattern."""
        statuses = self._files.globStatus(self._path(pattern)) or []
        return [status.getPath().getName() for status in statuses]

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._files.globStatus(self._path(pattern)) or [])

    def make(self, name: str = "") -> None:
        """Create the folder, or a subfolder, if it does not exist."""
        self._files.mkdirs(self._path(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        if self.has(new_name) or not self._files.rename(
            self._path(name), self._path(new_name)
        ):
            raise FileExistsError(f"{self.uri}/{new_name}")

    def read_note(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        """Write a small text file atomically, failing if it already exists."""
        temp_name = f"_{uuid4().hex}.draft"
        stream = self._files.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)


class ScratchFolder(Folder):
    """A uniquely named temporary folder for intermediate data, deleted on application exit.

    It is created under `spark.checkpoint.dir`, which all executors share, so its contents survive
    executor loss.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(spark, f"{_shared_root(spark)}/{prefix}-{uuid4().hex}")
        self.make()
        self._files.deleteOnExit(self._path(""))

    def discard(self) -> None:
        """Delete the folder early. Call this only once its contents are no longer needed."""
        self._files.delete(self._path(""), True)
        self._files.cancelDeleteOnExit(self._path(""))


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _single_machine_root()


@cache
def _single_machine_root() -> str:
    return f"file://{tempfile.mkdtemp(prefix='tallyhouse-')}"


def _materialize_as_parquet(
    rows: DataFrame, scratch: ScratchFolder, spark: SparkSession
) -> DataFrame:
    location = f"{scratch.uri}/rows"
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, so it is computed only once.

    This truncates the lineage and gives the optimizer accurate size statistics for later joins.
    """
    spark = rows.sparkSession
    return _materialize_as_parquet(rows, ScratchFolder(spark, "rows"), spark)


@contextmanager
def staged(rows: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of the block, reading them back with `spark` if given."""
    spark = spark or rows.sparkSession
    scratch = ScratchFolder(spark, "stage")
    try:
        yield _materialize_as_parquet(rows, scratch, spark)
    finally:
        scratch.discard()


class Passes:
    """Rolling checkpoint for loops in which each iteration needs only the previous result.

    When used as a context manager, it deletes the last checkpoint on exit.
    """

    def __init__(self):
        self._latest: ScratchFolder | None = None

    def __enter__(self) -> "Passes":
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`, then delete the previous checkpoint."""
        scratch = ScratchFolder(rows.sparkSession, "pass")
        materialized_rows = _materialize_as_parquet(rows, scratch, rows.sparkSession)
        self.discard()
        self._latest = scratch
        return materialized_rows

    def discard(self) -> None:
        """Delete the latest checkpoint, if any."""
        if self._latest:
            self._latest.discard()
            self._latest = None


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each job in the block ends, without waiting for garbage collection.

    Use this for a sequence of large steps that each materialize their result.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
