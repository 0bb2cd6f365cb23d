"""A text quality classifier trained with positive-unlabelled (PU) learning.

Trusted documents are the positive examples, and the whole corpus is the unlabelled mixture of good
and bad documents. A single pass aggregates all documents into a bounded-size histogram, which is
used both to estimate the class prior and to minimise the risk.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, when

from freightlake.llm.arrays import to_list_array
from freightlake.llm.batches import apply_text_udf
from freightlake.llm.frames import repartition_if_small, text_or_empty
from freightlake.llm.logistic import sigmoid
from freightlake.llm.positive_unlabelled import Histogram
from freightlake.llm.sampling import SampleSize, draw_stratified_sample
from freightlake.llm.text_profile import TextProfile

# Texts are binned by their two largest deviations, each discretised with these thresholds.
_DEVIATION_THRESHOLDS = (1e-9, 0.25, 0.5, 1, 1.5, 2.25, 3)
# Features are summed as fixed-point integers, so the sums do not depend on partitioning.
_FIXED_POINT_UNIT = 2.0**-16


@dataclass(frozen=True)
class QualityModel:
    """A linear model over a text's deviations from the profile of trusted texts.

    ``prior`` is the estimated fraction of good documents. A model fitted without any trusted text
    has no ``profile`` and scores every non-blank text 0.5.
    """

    profile: TextProfile | None
    coefficients: np.ndarray
    prior: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a quality score from 0 to 1 for each text in a chunk."""
        if self.profile is None:
            return np.full(len(texts), 0.5)
        return sigmoid((self.profile.departures(texts) * self.coefficients).sum(axis=1))


def fit_quality_model(
    documents: DataFrame,
    trusted: DataFrame,
    size: SampleSize = SampleSize(max_bytes=6 * 2**20),
) -> QualityModel:
    """Fit a model on all ``documents`` (``doc_id``, ``text``), with ``trusted`` ids as positives.

    The text profile used to scale the features is estimated from a sample of the trusted
    documents, limited by ``size``.
    """
    trusted = trusted.select("doc_id", lit(True).alias("label")).distinct()
    sample = draw_stratified_sample(documents, trusted, size)
    if not len(sample):
        return QualityModel(None, np.empty(0), 1.0)
    profile = TextProfile.of(sample.texts)
    histogram = _build_corpus_histogram(documents, trusted, profile)
    prior = histogram.estimate_prior()
    return QualityModel(profile, histogram.minimise_risk(prior), prior)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each row's full ``text``; higher is better.

    Null or blank texts score 0. Identical texts and duplicate rows get the same score.
    """
    return repartition_if_small(documents).withColumn("score", _quality_score(model))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that :func:`score_quality` scores at least ``threshold``, unchanged."""
    return repartition_if_small(documents).where(_quality_score(model) >= threshold)


def _quality_score(model: QualityModel) -> Column:
    score = apply_text_udf(lambda texts: [model.scores(texts)], "score double")["score"]
    return when(col("text").rlike(r"\S"), score).otherwise(0.0)


def _build_corpus_histogram(
    documents: DataFrame, trusted: DataFrame, profile: TextProfile
) -> Histogram:
    """Aggregate all documents into a histogram of at most about 100,000 bins, usually far fewer."""
    binned = apply_text_udf(
        partial(_bin_features, profile=profile), "bin long, units array<long>"
    )
    fold = (F.hash(text_or_empty()) >= 0).alias("half")
    binned_docs = repartition_if_small(documents).select(
        "doc_id", fold, binned.alias("binned")
    )
    feature_sums = array(*(F.sum(col("binned.units")[i]) for i in range(profile.width)))
    bins = (
        binned_docs.join(trusted, "doc_id", "left")
        .groupBy("half", "binned.bin")
        .agg(
            feature_sums.alias("units"),
            count("label").alias("good"),
            count("*").alias("all"),
        )
        .toArrow()
        .sort_by([("half", "ascending"), ("bin", "ascending")])
    )
    sums, n_trusted, n_docs, folds = (
        bins[n].to_numpy() for n in ("units", "good", "all", "half")
    )
    return Histogram(
        np.stack(sums) * _FIXED_POINT_UNIT / n_docs[:, None], n_trusted, n_docs, folds
    )


def _bin_features(texts: pa.Array, profile: TextProfile) -> tuple[np.ndarray, pa.Array]:
    features = profile.departures(texts)
    deviations = features[:, 1:]
    top_indices = np.argsort(-deviations, axis=1, kind="stable")[:, :2]
    levels = np.digitize(
        np.take_along_axis(deviations, top_indices, axis=1), _DEVIATION_THRESHOLDS
    )
    bins = np.hstack([top_indices, levels]) @ 256 ** np.arange(4)
    quantised = np.rint(features / _FIXED_POINT_UNIT).astype(np.int64)
    return bins, to_list_array(
        quantised.ravel(), np.arange(len(quantised) + 1) * profile.width
    )
