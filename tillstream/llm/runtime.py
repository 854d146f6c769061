"""Runtime support for the corpus operators: shipping code to executors and materializing intermediate tables."""

import io
import uuid
import zipfile
from collections.abc import Callable
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillstream.functions import ColumnOrName
from tillstream.llm import ragged
from tillstream.session import temporary_options
from tillstream.sources import files
from tillstream.sources.workspace import allocate_scratch_dir

# Maximum bytes of text that a task unpacks at once. A longer text gets its own chunk and is never split.
CHUNK_BYTES = 1 << 19

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on every executor, including those that join later."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    path = files.join(
        allocate_scratch_dir(spark, "library"),
        f"{package_dir.name}-{uuid.uuid4().hex}.zip",
    )
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage as Parquet and read it back.

    The result survives executor loss, so upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    path = allocate_scratch_dir(spark, label)
    with temporary_options(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def encode_utf8(text: ColumnOrName) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def map_texts(
    text: ColumnOrName,
    func: Callable[[list[bytes]], object],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF. It receives a chunk of complete texts as bytes and returns one value per text."""
    ship_library(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = ragged.chunk_slices(pc.binary_length(texts).to_numpy(), chunk_bytes)
        results = [
            pa.array(func(texts[chunk].to_pylist()), arrow_type) for chunk in chunks
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(process_batch, result_type)(encode_utf8(text))


def decode_texts(texts: list[bytes]) -> list[str]:
    """Decode texts as UTF-8, substituting the replacement character for invalid bytes."""
    return [text.decode(errors="replace") for text in texts]
