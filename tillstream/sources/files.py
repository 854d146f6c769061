"""File utilities built on the session's Hadoop FileSystem, so they work with any path that Spark supports."""

import uuid
from collections.abc import Iterator

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    return "/".join([folder.rstrip("/"), *parts])


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or directory with this name."""
    return name.startswith(("_", "."))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def is_on_local_disk(spark: SparkSession, path: str) -> bool:
    fs, _ = _get_fs_and_path(spark, path)
    return fs.getUri().getScheme() == "file"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, for readers that do not know the session's default file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def total_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield the names of a directory's entries, or nothing if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if fs.exists(hadoop_path):
        entries = fs.listStatusIterator(hadoop_path)
        while entries.hasNext():
            yield entries.next().getPath().getName()


def has_data(spark: SparkSession, path: str) -> bool:
    return any(not is_hidden(name) for name in names(spark, path))


def make_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small file, or None if it does not exist."""
    fs, hadoop_path = _get_raw_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _get_raw_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file atomically, so readers see either the old or the new contents."""
    temp_path = join(path.rpartition("/")[0], f"_draft-{uuid.uuid4().hex}")
    write_text(spark, temp_path, text)
    fs, hadoop_path = _get_raw_fs_and_path(spark, path)
    # On a local disk a plain rename overwrites atomically, whereas Rename.OVERWRITE deletes the destination first.
    if fs.getUri().getScheme() == "file" and fs.rename(
        _get_fs_and_path(spark, temp_path)[1], hadoop_path
    ):
        return
    rename_enum = _get_hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context = _get_hadoop_class(spark, "FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    file_context.rename(_get_fs_and_path(spark, temp_path)[1], hadoop_path, options)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or directory. The destination must not already exist."""
    fs, dest_path = _get_fs_and_path(spark, destination)
    fs.mkdirs(dest_path.getParent())
    if fs.exists(dest_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], dest_path
    ):
        raise OSError(f"cannot move {source} to {destination}")


class OwnFolder:
    """A file or directory with a unique random name. These are the only paths the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = join(parent, f"{label}-{uuid.uuid4().hex}")
        self._system, self._target = _get_fs_and_path(spark, self.path)

    def discard(self) -> None:
        self._system.delete(self._target, True)


def _get_hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return JavaClass(f"org.apache.hadoop.fs.{name}", spark._jvm._gateway_client)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_raw_fs_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Like `_get_fs_and_path`, but bypass local checksum files, which cannot be replaced atomically with the data."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        fs.getRawFileSystem() if fs.getUri().getScheme() == "file" else fs
    ), hadoop_path
