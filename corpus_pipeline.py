"""Five-stage pipeline that builds a training data mix from raw documents.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT

`DATA_DIR` contains `documents`, `labels` and `benchmark` as `<name>.parquet`. Each stage's output is materialized as
Parquet in the shared folder and read by the next stage, so losing an executor recomputes at most part of one stage.
Extra columns pass through every stage, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillstream.llm import (
    decontamination,
    mixing,
    personal_data,
    queries,
    simhash,
    toxicity,
)
from tillstream.llm.runtime import materialize
from tillstream.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.3 or higher, using a model trained on `labels`.

    Null and empty texts are kept, and nothing is dropped if there are no labels. Duplicate rows get the same result.
    """
    return toxicity.drop_toxic(
        docs, queries.train_toxicity_model(docs, queries.read(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (3-word shingles, Hamming distance <= 3), keeping one row with each cluster's lowest id.

    Null and empty texts form a single cluster. Rows with a null id are kept.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a `benchmark` item anywhere in their text. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. All rows are kept, and null texts remain null."""
    return personal_data.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows per the training mix config, numbering copies in `copy_no`. Texts with no words are dropped."""
    return mixing.mix(docs, queries.training_mix_config())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` and return the training mix."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
