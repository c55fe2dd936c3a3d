"""End-to-end tests for the plans and the corpus pipeline."""

import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import assert_same_rows, to_tuples
from tests.llm.made_up import collect_by_id, make_corpus_rows, make_documents_df
from tickloom.llm import plans
from tickloom.llm.corpus import save


def read_labels(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/labels.parquet").to_pylist()


def fraction_true(flags: list) -> float:
    return sum(flags) / len(flags)


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        pytest.param(plans.exact_copies, plans.EXACT_COPIES_SQL, id="exact copies"),
        pytest.param(
            plans.repeated_passages, plans.REPEATED_PASSAGES_SQL, id="repeated passages"
        ),
        pytest.param(
            plans.benchmark_leaks, plans.BENCHMARK_LEAKS_SQL, id="benchmark leaks"
        ),
    ],
)
def test_plan_matches_reference_sql(spark, capture, plan, sql):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{capture}/{name}.parquet").create_view(name)
        expected = conn.sql(sql).to_arrow_table()
    result_df = plan(spark, capture)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, to_tuples(expected))


def test_toxicity_is_accurate_on_held_out_split(spark, large_capture):
    scores = collect_by_id(plans.toxicity_scores(spark, large_capture))
    labelled = (row | scores[row["doc_id"]] for row in read_labels(large_capture))
    held_out = [row for row in labelled if row["held_out"]]
    assert fraction_true([row["predicted"] for row in held_out if row["toxic"]]) > 0.9
    assert (
        fraction_true([row["predicted"] for row in held_out if not row["toxic"]]) < 0.02
    )


def test_held_out_labels_do_not_affect_the_scores(spark, capture, tmp_path):
    labels = read_labels(capture)
    for row in labels:
        row["toxic"] ^= zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        Path(capture, "documents.parquet").resolve()
    )
    scores = collect_by_id(plans.toxicity_scores(spark, capture))
    assert collect_by_id(plans.toxicity_scores(spark, str(tmp_path))) == scores


def test_quality_is_accurate_on_held_out_split(spark, large_capture, tmp_path):
    labels = read_labels(large_capture)
    pq.write_table(pa.Table.from_pylist(labels[::2]), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        Path(large_capture, "documents.parquet").resolve()
    )
    grades = collect_by_id(plans.quality_grades(spark, str(tmp_path)))
    held_out = labels[1::2]
    assert (
        fraction_true(
            [grades[row["doc_id"]]["kept"] for row in held_out if row["quality"]]
        )
        > 0.99
    )
    assert (
        fraction_true(
            [grades[row["doc_id"]]["kept"] for row in held_out if not row["quality"]]
        )
        < 0.05
    )


def test_each_stage_drops_its_target_and_keeps_clean_documents(spark, capture):
    texts = pq.read_table(f"{capture}/documents.parquet")["text"].to_pylist()
    benchmark_text = max(
        pq.read_table(f"{capture}/benchmark.parquet")["text"].to_pylist(), key=len
    )
    high_quality_texts = [
        texts[row["doc_id"]] for row in read_labels(capture) if row["quality"]
    ]
    vocabulary = sorted(
        {word for text in high_quality_texts for word in text.split() if word.isalpha()}
    )
    clean_texts = [" ".join(vocabulary[offset::20]) for offset in range(5)]
    # Synthetic bad documents, ordered by the stage that should drop them.
    bad_texts = [
        clean_texts[0].replace(" ", "$$$ "),
        clean_texts[1].replace(" ", "", 1),
        clean_texts[2].replace("er", "Er", 1),
        f"{clean_texts.pop()} {benchmark_text}",
    ]
    docs = make_documents_df(
        spark,
        [
            *enumerate(clean_texts, 1000),
            *enumerate(bad_texts, 2000),
            *make_corpus_rows(),
        ],
    )
    columns = docs.columns
    for stage_number, (name, stage) in enumerate(corpus_pipeline.STAGES, 1):
        docs = save(stage(spark, docs, capture), name)
        remaining_df = (
            docs.where(F.col("doc_id").between(1000, 2999)).select("doc_id").distinct()
        )
        assert sorted(collect_by_id(remaining_df)) == [
            *range(1000, 1004),
            *range(2000 + stage_number, 2004),
        ]
        assert docs.columns == columns or stage is corpus_pipeline.pack


def test_pipeline_on_empty_tables(spark, capture, tmp_path):
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_schema(f"{capture}/{name}").empty_table(), tmp_path / name
        )
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "sequences")])
    assert spark.read.parquet(str(tmp_path / "sequences")).collect() == []
