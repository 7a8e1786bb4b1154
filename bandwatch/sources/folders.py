"""Working directories and small-file I/O on the cluster's shared storage.

This package never deletes files. Working directories are created under ``spark.checkpoint.dir``,
and cleanup is left to that directory's retention policy.
"""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local_mode(spark):
        raise ValueError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bandwatch-"))
    return sc.getCheckpointDir()


def new_working_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique working directory path on shared storage."""
    return f"{get_checkpoint_root(spark)}/bandwatch/{prefix}-{uuid.uuid4().hex}"


def materialize_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def snapshot(df: DataFrame) -> DataFrame:
    """Materialize ``df`` on shared storage, so it is computed once and survives executor loss."""
    return materialize_parquet(df, new_working_folder(df.sparkSession, "snapshot"))


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    if Folder(spark, path).is_file():
        # Spark streams only directories and globs, so wrap the file name in a glob.
        parent, sep, name = path.rpartition("/")
        path = f"{parent}{sep}{{{name}}}"
    return spark.readStream.schema(schema).options(**options).parquet(path)


def write_partitioned(
    df: DataFrame, partition_expr: Column, path: str
) -> dict[int, str]:
    """Write partitioned Parquet in one pass; map sorted partition values to directory names."""
    df.withColumn("part", partition_expr).write.partitionBy("part").parquet(path)
    partition_dirs = Folder(df.sparkSession, path).names()
    return dict(sorted((int(name.partition("=")[2]), name) for name in partition_dirs))


class Folder:
    """A directory on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def is_file(self) -> bool:
        """Return whether the path refers to a file."""
        return self._files.isFile(self._entry(""))

    def is_local(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def names(self, subdir: str = "") -> list[str]:
        """List the non-hidden entries of the directory or a subdirectory, sorted by name."""
        if not self.has(subdir):
            return []
        entries = (
            s.getPath().getName() for s in self._files.listStatus(self._entry(subdir))
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        stream = self._files.create(self._entry(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def reveal(self, staging_name: str, name: str) -> None:
        """Commit staged output by renaming it to ``name``, which must not already exist."""
        target = self._entry(name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._entry(staging_name), target
        ):
            raise FileExistsError(f"another writer has already made {self.path}/{name}")
