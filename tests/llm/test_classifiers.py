"""Held-out accuracy and edge-case tests for the quality, toxicity and language classifiers."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit

from freightlake.llm import queries
from freightlake.llm.language import fit_language_model, identify_languages
from freightlake.llm.quality import fit_quality_model, score_quality
from freightlake.llm.sampling import SampleSize, draw_stratified_sample
from freightlake.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    SYLLABLES,
    to_multiset,
    make_documents_df,
    edge_case_documents,
    generate_text,
    with_clashing_columns,
)

# These insults are made up for the tests.
INSULTS = ["grobnik", "snarfwit", "blurgh"]


def make_toxic_text(seed, words=80):
    tokens = generate_text(seed, words).split(" ")
    tokens[::25] = [INSULTS[(seed + i) % 3] for i in range(len(tokens[::25]))]
    return " ".join(tokens)


def make_low_quality_text(seed):
    words = generate_text(seed).split()
    return ["!! ".join(words).upper(), "$$$ ".join(words), f"{words[0]} " * 80][
        seed % 3
    ]


def confusion_counts(spark, data_dir, scored, label_col):
    """Count held-out documents by (label, prediction) pair."""
    labels = queries.read_table(spark, data_dir, "labels")
    return to_multiset(
        scored.where("held_out").join(labels, "doc_id"), label_col, "predicted"
    )


def classify_texts(spark, score_fn, model, texts):
    """Score ``texts`` along with the edge-case documents and return the rows for ``texts``."""
    rows = edge_case_documents() + list(enumerate(texts, start=100))
    result = score_fn(
        with_clashing_columns(make_documents_df(spark, rows)), model
    ).collect()
    assert len(result) == len(rows)
    assert all(0 <= row.score <= 1 for row in result)
    assert len({(row.text, row.score) for row in result}) == len(
        {text for _, text in rows}
    )
    by_text = {row.text: row for row in result}
    return [by_text[text] for text in texts]


def test_sample_is_bounded_stratified_and_independent_of_partitioning(spark):
    documents = make_documents_df(
        spark, [(n, f"text {n:04}") for n in range(900)] + [(0, "text 0000")] * 300
    )
    labels = documents.select("doc_id", (col("doc_id") % 100 == 1).alias("label"))
    by_rows = draw_stratified_sample(documents, labels, SampleSize(max_rows=50))
    by_bytes = draw_stratified_sample(
        documents.repartition(5), labels, SampleSize(max_bytes=9 * 30)
    )
    assert (len(by_rows), by_rows.labels.sum()) == (50, 9)
    assert by_rows.weights.sum() == pytest.approx(1200)
    assert by_bytes.texts == by_rows.texts[:30]


def test_quality_accuracy_on_held_out_documents(spark, supplied_data):
    data_dir = supplied_data(0.1)
    counts = confusion_counts(
        spark, data_dir, queries.quality_scores(spark, data_dir), "quality"
    )
    assert counts[1, 0] <= 0.01 * counts[1, 1]
    assert counts[0, 1] <= 0.05 * counts[0, 0]


def test_quality_model_learns_from_positive_and_unlabeled_examples(spark):
    corpus = make_documents_df(
        spark,
        [
            (n, make_low_quality_text(n) if n % 4 == 0 else generate_text(n))
            for n in range(600)
        ],
    )
    model = fit_quality_model(
        with_clashing_columns(corpus), corpus.where("doc_id % 4 = 1")
    )
    assert model.prior == pytest.approx(0.75, abs=0.06)
    texts = [
        generate_text(1000),
        make_low_quality_text(1001),
        f"{generate_text(1002)} {make_low_quality_text(1003) * 20}",
        None,
        " ",
    ]
    good, bad, bad_with_good_prefix, *blank = classify_texts(
        spark, score_quality, model, texts
    )
    assert good.score > 0.5 > max(bad.score, bad_with_good_prefix.score)
    assert [row.score for row in blank] == [0, 0]


def test_toxicity_accuracy_on_held_out_documents(spark, supplied_data):
    data_dir = supplied_data(0.1)
    counts = confusion_counts(
        spark, data_dir, queries.toxicity_scores(spark, data_dir), "toxic"
    )
    assert counts[0, 1] <= 0.01 * counts[0, 0]
    assert counts[1, 0] <= 0.25 * counts[1, 1]


def test_detects_toxic_passage_at_end_of_long_text(spark):
    corpus = make_documents_df(
        spark,
        [
            (n, make_toxic_text(n) if n % 5 == 0 else generate_text(n))
            for n in range(400)
        ],
    )
    labels = corpus.select(
        "doc_id", expr("IF(doc_id < 390, int(doc_id % 5 = 0), NULL) toxic")
    )
    model = fit_toxicity_model(
        with_clashing_columns(corpus), with_clashing_columns(labels)
    )
    text_with_toxic_suffix = (
        f"{generate_text(1001, 50_000)} {make_toxic_text(1002, 150)}"
    )
    texts = [
        make_toxic_text(1000).upper(),
        text_with_toxic_suffix,
        generate_text(1003),
        None,
    ]
    scores = [row.score for row in classify_texts(spark, score_toxicity, model, texts)]
    assert min(scores[:2]) > 0.7 and max(scores[2:]) < 0.1


def test_language_accuracy_on_held_out_documents(spark, supplied_data):
    data_dir = supplied_data(0.01)
    predicted = queries.document_languages(spark, data_dir).where("held_out")
    joined = predicted.join(queries.read_table(spark, data_dir, "documents"), "doc_id")
    counts = to_multiset(joined.select(col("lang") == col("lang_pred"), "is_reliable"))
    assert counts[True, True] >= 0.98 * counts.total()


def test_unknown_language_is_unreliable_and_text_without_letters_is_undetermined(spark):
    rows = [
        (n, generate_text(n, language=lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 30)
    ]
    rows += [
        (100, None, "aa"),
        (101, generate_text(0), None),
        (None, generate_text(0), "bb"),
    ]
    corpus = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_language_model(with_clashing_columns(corpus), steps_per_language=30)
    texts = [generate_text(1000, 6, lang) for lang in SYLLABLES]
    texts += ["совсем другой язык без единого знакомого слова", None, "12 + 3 = 😀"]
    *known, unknown, null, symbols = classify_texts(
        spark, identify_languages, model, texts
    )
    assert [(row.lang_pred, row.is_reliable) for row in known] == [
        (n, True) for n in SYLLABLES
    ]
    assert unknown.lang_pred in SYLLABLES and not unknown.is_reliable
    assert {(row.lang_pred, row.score) for row in (null, symbols)} == {("und", 0)}


def test_models_return_defaults_without_training_examples(spark):
    documents = make_documents_df(spark, [(1, "some words")]).withColumn(
        "lang", lit(None)
    )
    labels = documents.select("doc_id", lit(None).alias("toxic"))
    quality = score_quality(documents, fit_quality_model(documents, documents.limit(0)))
    toxicity = score_toxicity(documents, fit_toxicity_model(documents, labels))
    languages = identify_languages(documents, fit_language_model(documents))
    assert (quality.first().score, toxicity.first().score) == (0.5, 0.5)
    assert languages.first().lang_pred == "und"


@pytest.mark.parametrize(
    ("query", "table", "column", "other"),
    [
        (queries.quality_scores, "labels", "quality", 1),
        (queries.toxicity_scores, "labels", "toxic", 1),
        (queries.document_languages, "documents", "lang", "xx"),
    ],
)
def test_held_out_labels_do_not_leak(
    spark, supplied_data, tmp_path, query, table, column, other
):
    baseline = to_multiset(query(spark, supplied_data(0.001)))
    held_out_ids = [doc_id for doc_id, is_held_out, *_ in baseline if is_held_out]
    for name in ("documents", "labels"):
        pdf = pq.read_table(f"{supplied_data(0.001)}/{name}.parquet").to_pandas()
        if name == table:
            pdf.loc[pdf.doc_id.isin(held_out_ids), column] = other
        pdf[::-1].to_parquet(tmp_path / f"{name}.parquet", index=False)
    assert to_multiset(query(spark, str(tmp_path))) == baseline
