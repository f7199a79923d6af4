"""Lightweight metadata operations on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or ``None`` if ``path`` is on a remote file system."""
    fs, hadoop_path = _resolve(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file or folder tree, or 0 if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def listed_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``df``, without copying the list out of the JVM."""
    spark = df.sparkSession
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    uris = array_seq.unsafeWrapArray(df._jdf.inputFiles())
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")


def partition_folder(spark: SparkSession, column: str, value: object) -> str:
    """Return the Hive-style folder name that Spark uses for a partition value."""
    utils = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
    )
    return utils.getPartitionPathString(column, None if value is None else str(value))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return ``None`` if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


class OwnedFolder:
    """A folder created by this run. Only such folders can be deleted through the library."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        if exists(spark, path):
            raise FileExistsError(path)
        self.spark = spark
        self.path = path

    def remove(self) -> None:
        fs, hadoop_path = _resolve(self.spark, self.path)
        fs.delete(hadoop_path, True)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path
