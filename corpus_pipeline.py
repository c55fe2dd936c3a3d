"""From raw documents to packed training windows, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. All stages but the last filter rows and preserve the input columns. Null
text is treated as empty, and empty input produces empty output. From the second stage on, rows are
deduplicated by id and rows with a null id are dropped.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.corpus import save, deduplicate_by_id, anti_join_ids
from tickloom.llm.decontamination import select_uncontaminated
from tickloom.llm.exact_dedup import find_exact_duplicates
from tickloom.llm.packing import assemble_sequences
from tickloom.llm.plans import (
    WELL_WRITTEN,
    pack_for_training,
    read_table,
    train_quality_model,
)
from tickloom.llm.quality import filter_by_quality
from tickloom.llm.simhash import find_near_duplicates


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labels in ``sf_dir`` and keep documents classified as well written."""
    return filter_by_quality(docs, train_quality_model(spark, sf_dir), WELL_WRITTEN)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace. Keep the longest, breaking ties by smallest id."""
    return anti_join_ids(
        deduplicate_by_id(docs), find_exact_duplicates(docs).where("not kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of SimHashes linked by Hamming distance <= 2."""
    components_df = find_near_duplicates(docs, shingle_words=3, max_distance=2)
    return anti_join_ids(
        deduplicate_by_id(docs), components_df.where("doc_id != component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item, as the remaining text may leak the answer."""
    return select_uncontaminated(
        docs, read_table(spark, sf_dir, "benchmark"), min_words=10
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into segments of 1024-token windows, each with its token ids."""
    return pack_for_training(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="holds documents, labels and benchmark as <name>.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences, one row each")
    args = parser.parse_args(argv)
    segments_df = run(SparkSession.builder.getOrCreate(), args.tables)
    assemble_sequences(segments_df).write.parquet(args.output)


if __name__ == "__main__":
    main()
