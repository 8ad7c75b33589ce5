"""Output tables and scratch storage on any file system that Spark supports.

Intermediate results are written to the shared folder set by ``spark.checkpoint.dir``, so they
survive executor loss. Outputs are never overwritten: writing to an existing path is an error, and
publishing to it keeps the existing data.
"""

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_scoped_scratch: ContextVar[list["Folder"] | None] = ContextVar(
    "scoped_scratch", default=None
)

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Folder:
    """A file system path and the SparkSession used to read and write it."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return hadoop_path.getFileSystem(hadoop_conf), hadoop_path

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, hadoop_path = self._resolve()
        return fs.exists(hadoop_path)

    def create(self) -> "Folder":
        """Create this folder and return it."""
        fs, hadoop_path = self._resolve()
        fs.mkdirs(hadoop_path)
        return self

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this folder that match the glob pattern."""
        fs, hadoop_path = (self / pattern)._resolve()
        return sorted(
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        )

    def rename_to(self, target: "Folder") -> None:
        """Rename this folder to ``target``, which must not already exist."""
        fs, source = self._resolve()
        _, destination = target._resolve()
        fs.mkdirs(destination.getParent())
        if fs.exists(destination) or not fs.rename(source, destination):
            raise FileExistsError(f"cannot publish {self.path} as {target.path}")

    def read(self) -> DataFrame:
        """Read the Parquet table at this path."""
        return self.spark.read.parquet(self.path)

    def write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write the rows to this path as Parquet and return the written table."""
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        rows.write.parquet(
            self.path, partitionBy=list(partition_by) or None, compression=codec
        )
        written_df = self.spark.read.schema(rows.schema).parquet(self.path)
        return written_df.select(*rows.columns) if partition_by else written_df

    def make_once(self, write_func: Callable[["Folder"], object]) -> None:
        """If this path is missing, run ``write_func`` on a staging folder and move it here."""
        if not self.exists():
            parent, separator, _ = self.path.rstrip("/").rpartition("/")
            staging = Folder(
                self.spark, f"{parent}{separator}_draft-{uuid.uuid4().hex}"
            )
            write_func(staging)
            staging.rename_to(self)

    def publish(self, rows: DataFrame) -> DataFrame:
        """Write like :meth:`write`, but atomically, skipping the write if the path exists."""
        self.make_once(lambda staging: staging.write(rows))
        return self.spark.read.schema(rows.schema).parquet(self.path)

    def publish_text(self, lines_df: DataFrame) -> None:
        """Publish ``line_text`` ordered by ``line_no``, as files whose names sort in that order."""
        sorted_df = lines_df.orderBy("line_no").select("line_text")
        self.make_once(lambda staging: sorted_df.write.text(staging.path))

    def claim(self, *inputs: object) -> None:
        """Mark this folder with a hash of the inputs, so only a matching run can resume in it."""
        marker = self / f"_run-{hashlib.sha256(repr(inputs).encode()).hexdigest()[:32]}"
        if self.glob("_run-*") and not marker.exists():
            raise FileExistsError(
                f"{self.path} holds the results of other input or settings"
            )
        marker.create()


def _scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Create a new folder in the shared scratch space.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise on application exit.
    """
    folder = (
        Folder(spark, _scratch_root(spark)) / f"shelfwise-{label}-{uuid.uuid4().hex}"
    )
    folder.create()
    scope = _scoped_scratch.get()
    if scope is None:
        fs, hadoop_path = folder._resolve()
        fs.deleteOnExit(hadoop_path)
    else:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block when it exits. Needed for long-running jobs."""
    created_folders: list[Folder] = []
    token = _scoped_scratch.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        for folder in created_folders:
            _remove_scratch(folder)


def _remove_scratch(folder: Folder) -> None:
    """Recursively delete a folder created by :func:`scratch_folder`."""
    fs, hadoop_path = folder._resolve()
    fs.delete(hadoop_path, True)


def output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return the folder at ``path``, or a temporary scratch folder if ``path`` is None."""
    return scratch_folder(spark, "output") if path is None else Folder(spark, path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write in the block.

    Otherwise shuffle files remain until JVM garbage collection and accumulate on disk during long
    jobs. An explicit setting on the session takes precedence.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute the rows once, write them to a scratch table and return that table.

    This truncates lineage like a reliable checkpoint. Parquet also enables column pruning
    downstream and gives the planner an accurate table size for broadcast decisions.
    """
    return (scratch_folder(rows.sparkSession, label) / "rows").write(rows)


def materialize_and_clean_up(rows: DataFrame, label: str) -> DataFrame:
    """Call :func:`materialize` and clean up its shuffle files, leaving only the table on disk."""
    with releasing_shuffles(rows.sparkSession):
        return materialize(rows, label)


class BatchedScratchTable:
    """A scratch table consumed in batches, partitioned by the zero-based batch index ``wave``."""

    def __init__(self, rows: DataFrame, num_batches: int, label: str):
        self._folder = scratch_folder(rows.sparkSession, label) / "rows"
        self._waves = num_batches
        self.rows = self._folder.write(rows, ["wave"])

    def use_up(self) -> Iterator[DataFrame]:
        """Yield each batch, deleting its partition from disk when the next one is requested."""
        for batch_index in range(self._waves):
            yield self.rows.filter(self.rows.wave == batch_index).drop("wave")
            _remove_scratch(self._folder / f"wave={batch_index}")


class LoopCheckpoint:
    """A checkpoint for loops in which each iteration is computed from the previous one.

    Storing an iteration deletes its shuffle files and the previous checkpoint, so at most two
    tables are on disk at a time.
    """

    def __init__(self, label: str):
        self._purpose = label
        self._latest: Folder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Store the rows like :func:`materialize`, invalidating the previous call's DataFrame."""
        folder = scratch_folder(rows.sparkSession, self._purpose)
        with releasing_shuffles(rows.sparkSession):
            checkpoint_df = (folder / "rows").write(rows)
        if self._latest:
            _remove_scratch(self._latest)
        self._latest = folder
        return checkpoint_df
