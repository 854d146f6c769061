"""Track a directory's latest complete version in a pointer file, so readers never see a partial write."""

from pyspark.sql import SparkSession

from tillstream.sources import files

_POINTER_FILE = "_CURRENT"


def get_current_path(spark: SparkSession, base_dir: str) -> str | None:
    """Return the path of the most recently published version, or None if nothing has been published."""
    version_name = files.read_text(spark, files.join(base_dir, _POINTER_FILE))
    return files.join(base_dir, version_name.strip()) if version_name else None


def publish(spark: SparkSession, version_path: str) -> None:
    """Mark a fully written directory as its parent's current version. Older versions are retained."""
    base_dir, version_name = version_path.rsplit("/", 1)
    files.write_text_atomic(spark, files.join(base_dir, _POINTER_FILE), version_name)
