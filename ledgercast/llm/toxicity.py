"""Toxicity scoring based on maximal-scoring segments.

Each word is scored by its log-odds of appearing in a toxic versus a clean document. Clean text has a negative expected
score, so toxic passages show up as high-scoring segments regardless of document length. Segment scores under the null
hypothesis follow an extreme-value distribution (Karlin and Altschul, 1990), which is fitted on the clean examples.
Significant segments are reported as passages, and their total surprisal is calibrated into the document score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    greatest,
    lit,
    log,
    log1p,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgercast.functions.columns import bind
from ledgercast.llm.arrays import (
    lengths_to_offsets,
    distinct,
    lookup_sorted,
    parent_indices,
    slice_by_text_bytes,
)
from ledgercast.llm.corpus import stored, select_texts
from ledgercast.llm.words import hash_alphanumeric_tokens

_SCAN_SCHEMA = "struct<n_words: bigint, segments: array<struct<start: bigint, end: bigint, score: double>>>"
_SEGMENTS_TYPE = pa.list_(
    pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
)
# Background words must score below zero regardless of the training data, or segments would never end.
_MAX_BACKGROUND_SCORE = -0.001
# Keeps the decay finite when every clean segment has the minimum word score.
_MIN_EXCESS_SCORE = 0.1
# Initial intercept and slope for calibration, also used as the fallback when there are no examples.
_DEFAULT_CALIBRATION = (-3.0, 1.5)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity model.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of their id. The Dirichlet priors add
    ``prior_count`` pseudo-counts to each word, split in proportion to class size. A word gets its own log-odds if their
    magnitude reaches ``min_log_odds`` and its G statistic reaches ``min_evidence`` (p = 0.0001); all other words share
    a background score. The model is broadcast, so if the vocabulary exceeds ``broadcast_words``, training is retried
    with half the examples. A passage is significant if clean text of the same length as the document is expected to
    contain at most ``max_e_value`` segments that score at least as high.
    """

    max_examples: int = 500_000
    broadcast_words: int = 4_000_000
    prior_count: float = 5.0
    min_log_odds: float = 1.0
    min_evidence: float = 15.14
    max_e_value: float = 0.05


@dataclass(frozen=True)
class NullDistribution:
    """Null model: n clean words are expected to contain ``rate * n * exp(-decay * x)`` segments scoring at least x."""

    rate: float
    decay: float
    max_e_value: float

    def passages(self, scan: Column) -> Column:
        """Return the significant segments of a scanned text, each with its ``surprise`` (negative log E-value)."""
        log_expected = log(self.rate * scan["n_words"])
        segments = transform(
            scan["segments"],
            lambda s: s.withField("surprise", self.decay * s["score"] - log_expected),
        )
        return F.filter(
            segments, lambda segment: segment["surprise"] >= -math.log(self.max_e_value)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted word hashes, their log-odds followed by the background score, and the calibration parameters."""

    words: np.ndarray
    log_odds: np.ndarray
    chance: NullDistribution
    intercept: float
    slope: float

    def assess(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct with the text's toxicity ``score``, from 0 to 1, and all of its toxic ``passages``.

        A passage spans the zero-based alphanumeric token range [``start``, ``end``). Text with no passages, including
        null or empty text, gets the minimum score. Each row is scored independently, using only its text.
        """

        def build_result(passages: Column) -> Column:
            score = 1 / (
                1 + exp(-self.intercept - self.slope * _aggregate_evidence(passages))
            )
            return struct(score.alias("score"), passages.alias("passages"))

        scan = _scan(
            spark, self.words, self.log_odds[None], coalesce(text, lit("")), lit(0)
        )
        return bind(bind(scan, self.chance.passages), build_result)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Words are counted once per document, and texts are deduplicated per label. Conflicting labels resolve to toxic, and
    label rows with a null are ignored. If either class is missing, the vocabulary is empty and all texts score equally.
    """
    spark = docs.sparkSession
    limit = settings.max_examples
    while True:
        examples = stored(
            _sample_training_examples(docs, labels, limit), "toxicity-examples"
        )
        if word_scores := _compute_word_log_odds(
            stored(_count_document_frequencies(examples), "toxicity-words"), settings
        ):
            break
        limit = min(limit, examples.count()) // 2
    words, log_odds = word_scores

    # Leave-one-out: exclude each example's own words from the counts so that it is scored like unseen text.
    scan = _scan(spark, words, log_odds[:2], col("text"), col("toxic"))
    scans = stored(examples.select("toxic", scan.alias("scan")), "toxicity-scans")
    null_dist = _fit_null_distribution(
        scans.filter("toxic = 0").select("scan.*"), settings
    )

    evidence = F.round(_aggregate_evidence(null_dist.passages(col("scan"))), 2)
    histogram = (
        scans.groupBy(evidence).agg(F.sum("toxic"), F.sum(1 - col("toxic"))).collect()
    )
    return ToxicityModel(
        words,
        log_odds[2],
        null_dist,
        *_fit_calibration(*np.array(histogram, float).reshape(-1, 3).T),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Does not shuffle."""
    return docs.filter(
        model.assess(docs.sparkSession, col("text"))["score"] < threshold
    )


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return all maximal-scoring segments as (start, end, sum), in linear time (Ruzzo and Tompa, 1999)."""
    prefix_sums = np.concatenate(([0.0], np.cumsum(scores)))
    positive_idx = np.flatnonzero(scores > 0)
    # Entries hold start, end, the prefix sum at each, and the index of the last earlier segment with a lower start sum.
    stack: list[tuple[int, int, float, float, int]] = []
    for position, low, high in zip(
        positive_idx.tolist(),
        prefix_sums[positive_idx].tolist(),
        prefix_sums[positive_idx + 1].tolist(),
    ):
        start, prev_idx = position, len(stack) - 1
        while True:
            while prev_idx >= 0 and stack[prev_idx][2] >= low:
                prev_idx = stack[prev_idx][4]
            if prev_idx < 0 or stack[prev_idx][3] >= high:
                break
            merge_idx = prev_idx
            start, _, low, _, prev_idx = stack[merge_idx]
            del stack[merge_idx:]
        stack.append((start, position + 1, low, high, prev_idx))
    return [(start, end, high - low) for start, end, low, high, _ in stack]


def _scan(
    spark: SparkSession,
    words: np.ndarray,
    log_odds: np.ndarray,
    text: Column,
    variant: Column,
) -> Column:
    """Return a text's word count and maximal segments, scored with the ``log_odds`` row indexed by ``variant``."""
    broadcast_model = spark.sparkContext.broadcast((words, log_odds))

    @arrow_udf(_SCAN_SCHEMA)
    def scan(text: pa.Array, variant: pa.Array) -> pa.Array:
        vocabulary, score_table = broadcast_model.value
        n_words = np.zeros(len(text), np.int64)
        segments = []
        for chunk in slice_by_text_bytes(text):
            hashes, n_words[chunk] = hash_alphanumeric_tokens(text[chunk])
            scores = score_table[
                np.repeat(variant[chunk].to_numpy(), n_words[chunk]),
                lookup_sorted(vocabulary, hashes),
            ]
            segments += map(
                maximal_segments,
                np.split(scores, lengths_to_offsets(n_words[chunk])[1:-1]),
            )
        return pa.StructArray.from_arrays(
            [n_words, pa.array(segments, _SEGMENTS_TYPE)], ["n_words", "segments"]
        )

    return scan(text, variant)


def _aggregate_evidence(passages: Column) -> Column:
    return log1p(
        aggregate(passages, lit(0.0), lambda acc, passage: acc + passage["surprise"])
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    sample_key = pmod(xxhash64("doc_id"), lit(1 << 40)) / (1 << 40)
    label_count = valid_labels.count()
    sampled_labels = (
        valid_labels.filter(sample_key * label_count < limit)
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    if label_count > limit:
        sampled_labels = sampled_labels.orderBy(sample_key, "doc_id").limit(limit)
    return (
        select_texts(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .select("toxic", "text")
        .distinct()
    )


def _count_document_frequencies(examples: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` examples that contain each ``word``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_text_bytes(batch["text"], 4 << 20):
                hashes, lengths = hash_alphanumeric_tokens(batch["text"][chunk])
                words, word_idx = np.unique(hashes, return_inverse=True)
                word_idx, example_idx = np.divmod(
                    distinct(word_idx * len(lengths) + parent_indices(lengths)),
                    len(lengths),
                )
                is_toxic = batch["toxic"][chunk].to_numpy()[example_idx] == 1
                toxic, clean = (
                    np.bincount(word_idx[mask], minlength=len(words))
                    for mask in (is_toxic, ~is_toxic)
                )
                yield pa.record_batch(
                    {"word": words.view(np.int64), "toxic": toxic, "clean": clean}
                )

    partial_counts = examples.mapInArrow(
        count_partition, "word bigint, toxic bigint, clean bigint"
    )
    return partial_counts.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _compute_word_log_odds(
    counts: DataFrame, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return the significant words and three log-odds rows: one clean example held out, one toxic held out, and none.

    Return None if the vocabulary is too large to broadcast.
    """
    toxic_total, clean_total = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic_total or not clean_total:
        return np.zeros(0, np.uint64), np.full((3, 1), _MAX_BACKGROUND_SCORE)
    toxic_share = toxic_total / (toxic_total + clean_total)
    prior = settings.prior_count

    def g_statistic(toxic: Column, clean: Column) -> Column:
        classes = (toxic, toxic_share), (clean, 1 - toxic_share)
        return sum(
            when(n > 0, 2 * n * log(n / (share * (toxic + clean)))).otherwise(0.0)
            for n, share in classes
        )

    def significant_log_odds(toxic: Column, clean: Column) -> Column:
        log_ratio = log(
            (toxic / toxic_share + prior) / (clean / (1 - toxic_share) + prior)
        )
        is_significant = g_statistic(toxic, clean) >= settings.min_evidence
        return when(
            is_significant & (F.abs(log_ratio) >= settings.min_log_odds), log_ratio
        )

    toxic, clean = col("toxic"), col("clean")
    variants = {
        "without_clean": significant_log_odds(toxic, greatest(clean - 1, lit(0))),
        "without_toxic": significant_log_odds(greatest(toxic - 1, lit(0)), clean),
        "with_all": significant_log_odds(toxic, clean),
    }
    significant_words = counts.withColumns(variants).dropna(
        how="all", subset=list(variants)
    )
    if significant_words.count() > settings.broadcast_words:
        return None
    table = significant_words.toArrow()

    words = table["word"].to_numpy().view(np.uint64)
    log_odds = np.stack([table[name].to_numpy() for name in variants])
    has_score = ~np.isnan(log_odds[2])
    background_toxic = toxic_total - table["toxic"].to_numpy()[has_score].sum()
    background_clean = clean_total - table["clean"].to_numpy()[has_score].sum()
    background_score = math.log(
        (background_toxic / toxic_share + prior)
        / (background_clean / (1 - toxic_share) + prior)
    )
    order = np.argsort(words)
    log_odds = np.pad(log_odds[:, order], ((0, 0), (0, 1)), constant_values=np.nan)
    return words[order], np.nan_to_num(
        log_odds, nan=min(background_score, _MAX_BACKGROUND_SCORE)
    )


def _fit_null_distribution(
    clean_scans: DataFrame, settings: ToxicitySettings
) -> NullDistribution:
    """Fit the exponential tail of clean segment scores using the median, which is robust to label noise.

    Exact log-odds would have decay rate 1. This prior is weighted as one segment and sets the rate if there are none.
    """
    scores = clean_scans.select(explode("segments.score").alias("score"))
    count, median = scores.agg(F.count("*"), F.median(F.round("score", 2))).first()
    excess = max((median or 0) - settings.min_log_odds, _MIN_EXCESS_SCORE)
    decay = (count + 1) / (count * excess / math.log(2) + 1)
    n_words = clean_scans.agg(F.sum("n_words")).first()[0] or 1
    return NullDistribution(
        (count + 1) * math.exp(decay * settings.min_log_odds) / n_words,
        decay,
        settings.max_e_value,
    )


def _fit_calibration(
    evidence: np.ndarray, toxic: np.ndarray, clean: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression to the evidence histogram, with weak L2 regularization towards the default calibration.

    Each step uses an upper bound on the Hessian (Böhning and Lindsay, 1988), so it cannot overshoot.
    """
    design = np.column_stack((np.ones_like(evidence), evidence))
    prior_coef = np.array(_DEFAULT_CALIBRATION)
    reg_param = 0.1
    inv_hessian_bound = np.linalg.inv(
        design.T * (toxic + clean) / 4 @ design + reg_param * np.eye(2)
    )
    coef = prior_coef.copy()
    for _ in range(2000):
        expected = (toxic + clean) / (1 + np.exp(-design @ coef))
        coef += inv_hessian_bound @ (
            design.T @ (toxic - expected) - reg_param * (coef - prior_coef)
        )
    return float(coef[0]), max(0.0, float(coef[1]))
