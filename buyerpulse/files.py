"""File utilities built on the Hadoop FileSystem API, for local, HDFS and object store paths."""

from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def count(spark: SparkSession, path: str) -> int:
    """Count the files under a directory without listing them in Python."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getFileCount()


def digest(spark: SparkSession, path: str) -> str:
    """Return the MD5 checksum of a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return spark._jvm.org.apache.hadoop.io.MD5Hash.digest(stream).toString()
    finally:
        stream.close()


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return the modification time of a file or directory in epoch milliseconds."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Mark a directory created by this application for deletion on exit."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def write_zip(spark: SparkSession, path: str, src_dir: str) -> None:
    """Write all files under a directory to an uncompressed ZIP archive. Files are streamed, so they can be any size."""
    (dest_fs, dest_path), (src_fs, src_path) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, src_dir)

    def add_directory(directory, prefix: str) -> None:
        for status in src_fs.listStatus(directory):
            name = prefix + status.getPath().getName()
            if status.isDirectory():
                add_directory(status.getPath(), f"{name}/")
            else:
                archive.putNextEntry(spark._jvm.java.util.zip.ZipEntry(name))
                with closing(src_fs.open(status.getPath())) as stream:
                    stream.transferTo(archive)

    with closing(
        spark._jvm.java.util.zip.ZipOutputStream(dest_fs.create(dest_path))
    ) as archive:
        archive.setLevel(0)
        add_directory(src_path, "")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
