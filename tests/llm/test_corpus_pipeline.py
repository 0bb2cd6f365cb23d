"""Test that each pipeline stage applies only its own transformation to the previous output."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

import corpus_pipeline
from freightlake.llm import queries
from freightlake.llm.__main__ import main
from freightlake.llm.frames import materialize_to_scratch
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    edge_case_documents,
    read_stored_rows,
    with_clashing_columns,
)

STAGES = dict(corpus_pipeline.STAGES)
REPORTS = [*queries.REPORTS, corpus_pipeline.run]


def test_each_stage_handles_its_injected_defect(spark, supplied_data):
    data_dir = supplied_data(0.01)
    clean_ids = {
        doc_id
        for doc_id, quality in read_stored_rows(data_dir, "labels", "doc_id", "quality")
        if quality
    }
    uncontaminated_df = queries.benchmark_overlap(spark, data_dir).where(
        "NOT contaminated AND n_words > 300"
    )
    clean_ids &= {doc_id for (doc_id,) in to_multiset(uncontaminated_df, "doc_id")}
    texts = {
        text
        for doc_id, text in read_stored_rows(data_dir, "documents", "doc_id", "text")
        if doc_id in clean_ids
    }
    clean_text, contamination_base, secret_base = sorted(
        text for text in texts if "=" not in text
    )[::20][:3]
    benchmark_text = read_stored_rows(data_dir, "benchmark", "text")[0][0]
    # The spam and the password are synthetic test data.
    input_texts = [
        clean_text,
        "BUY!! NOW!! " * 99,
        f"{clean_text}\n",
        f"{contamination_base} {benchmark_text}",
    ]
    input_texts.append(f"{secret_base} password=made-up-1")
    docs_df = make_documents_df(spark, list(enumerate(input_texts))).withColumn(
        "n_chars", length("text")
    )

    retained_ids_by_stage = {}
    for name, stage in STAGES.items():
        docs_df = materialize_to_scratch(stage(spark, docs_df, data_dir))
        retained_ids_by_stage[name] = {
            doc_id for (doc_id,) in to_multiset(docs_df, "doc_id")
        }
        if name == "secrets":
            expected = [clean_text, f"{secret_base} password=<SECRET>"]
            assert set(to_multiset(docs_df, "text", "n_chars")) == {
                (text, len(text)) for text in expected
            }
    assert list(retained_ids_by_stage.values()) == [
        {0, 2, 3, 4},
        {0, 3, 4},
        {0, 4},
        {0, 4},
        {0, 4},
    ]


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_stage_preserves_schema_and_values_of_edge_case_rows(
    spark, supplied_data, name
):
    docs_df = with_clashing_columns(make_documents_df(spark, edge_case_documents()))
    result_df = materialize_to_scratch(
        STAGES[name](spark, docs_df, supplied_data(0.001))
    )
    assert result_df.dtypes == docs_df.dtypes
    assert to_multiset(result_df.drop("tags")) <= to_multiset(docs_df.drop("tags"))


def test_full_pipeline_packs_most_documents_without_losing_tokens(spark, supplied_data):
    packed_df = corpus_pipeline.run(spark, supplied_data(0.001))
    token_counts = (
        packed_df.groupBy("doc_id", "doc_tokens")
        .agg(F.sum(length("token_ids") / 4))
        .collect()
    )
    assert all(expected == actual for _, expected, actual in token_counts)
    assert (
        0.6
        < len(token_counts)
        / len(read_stored_rows(supplied_data(0.001), "documents", "doc_id"))
        < 0.9
    )


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_report_returns_no_rows_for_empty_tables(
    spark, supplied_data, tmp_path, report
):
    for name in ("documents", "labels", "benchmark", "embeddings", "pages"):
        schema = pq.read_schema(f"{supplied_data(0.001)}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert report(spark, str(tmp_path)).collect() == []


def test_cli_runs_report(spark, supplied_data, tmp_path):
    main(
        [
            "benchmark_overlap",
            f"--data={supplied_data(0.001)}",
            f"--output={tmp_path}/result",
        ]
    )
    rows = read_stored_rows(supplied_data(0.001), "documents", "doc_id")
    assert pq.read_table(tmp_path / "result").num_rows == len(rows)
