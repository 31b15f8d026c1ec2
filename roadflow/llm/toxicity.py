"""Toxicity scoring with a convolutional classifier and per-language thresholds.

The network is trained on a bounded sample of labelled texts, then scores each full text in one
narrow transformation. A score depends only on the text. Thresholds are calibrated on labelled rows
excluded from training, because the network is more confident on training data than on unseen texts.
"""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    crc32,
    explode,
    floor,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from roadflow.llm.corpus import text_columns, unpack_with_results, materialize
from roadflow.llm.text_cnn import CnnSettings, TextCnn, hashed_words
from roadflow.llm.texts import TextBatch
from roadflow.sources import scratch
from roadflow.sources.tables import create_literal_df

log = logging.getLogger(__name__)

DEFAULT_THRESHOLD = 0.7

# One in N labels is excluded from training and reserved for threshold calibration.
_CALIBRATION_ONE_IN = 8

_THRESHOLD_STEPS = 100
# Regularization: moving a threshold 0.1 from the default costs as much as one misclassified row.
_ERRORS_PER_UNIT_MOVED = 10


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for the training sample. Up to ``texts_per_class`` texts per class are sampled by
    id hash, then included untruncated while they fit within ``total_bytes``. A text that exceeds
    the remaining budget is skipped, and later texts are still considered.
    """

    texts_per_class: int = 6_000
    total_bytes: int = 48 << 20


def is_held_out(doc_id: Column) -> Column:
    """Return whether a row is in the holdout set (one third of ids). False for a null id."""
    return coalesce(crc32(doc_id.cast("string")) % 3 == 1, lit(False))


def fit_network(
    docs: DataFrame,
    labels: DataFrame,
    bounds: SampleLimits | None = None,
    settings: CnnSettings | None = None,
) -> TextCnn:
    """Fit the classifier to ``labels`` (doc_id, toxic).

    Labels with a null id or value are ignored, and an id with conflicting labels counts as toxic.
    Texts are deduplicated before training. If the sample lacks either class, the returned network
    scores every text 0.5.
    """
    bounds = bounds or SampleLimits()
    id_hash, labels = xxhash64("doc_id"), _deduplicate_labels(labels)
    clean_df, toxic_df = (
        labels.where(col("toxic") == label)
        .orderBy(id_hash)
        .limit(bounds.texts_per_class)
        for label in (0, 1)
    )
    text = coalesce("text", lit("")).alias("text")
    with scratch.scope(docs.sparkSession):
        candidates_df = materialize(
            docs.select("doc_id", text)
            .join(broadcast(clean_df.union(toxic_df)), "doc_id")
            .groupBy("text")
            .agg(F.max("toxic").alias("toxic"))
            .select(
                "*", xxhash64("text").alias("lot"), octet_length("text").alias("bytes")
            ),
            "labelled-texts",
        )
        sizes_df = (
            candidates_df.select("lot", "bytes")
            .orderBy("lot")
            .limit(2 * bounds.texts_per_class)
        )
        remaining_bytes, selected_hashes = bounds.total_bytes, []
        for text_hash, size in sizes_df.collect():
            if size <= remaining_bytes:
                remaining_bytes -= size
                selected_hashes.append((text_hash,))
        selected_df = create_literal_df(docs.sparkSession, selected_hashes, "lot long")
        sample = candidates_df.join(
            broadcast(selected_df), "lot", "left_semi"
        ).toArrow()
    if len(sample["toxic"].unique()) < 2:
        log.warning(
            "the sample lacks toxic or clean texts, so every text will score 0.5"
        )
        return TextCnn.undecided()
    sample = sample.sort_by("lot")
    hashed_slices = map(
        hashed_words, TextBatch.of(sample["text"].combine_chunks()).slices()
    )
    hashes, counts = map(np.concatenate, zip(*hashed_slices, strict=True))
    return TextCnn.fit(
        hashes, counts, sample["toxic"].to_numpy(), settings or CnnSettings()
    )


def with_scores(docs: DataFrame, network: TextCnn) -> DataFrame:
    """Add a ``score`` from 0 to 1. Null text is scored as empty, and duplicates get equal scores.

    An existing ``score`` column is replaced; other columns are preserved.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(network))

    def score_batch(texts: TextBatch) -> dict[str, np.ndarray]:
        return {"score": TextCnn(**broadcast_params.value).scores(texts)}

    return docs.withColumns(
        text_columns(docs.sparkSession, col("text"), score_batch, "score double")
    )


def calibrate(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``threshold`` that minimizes misclassifications for each ``lang`` with labels.

    Distance from the default is penalized, so a few labels cannot move a threshold far.
    """
    step, toxic = col("step"), col("toxic")
    score_bucket = floor(col("score") * _THRESHOLD_STEPS)
    histograms_df = (
        scored.select("doc_id", _language(scored), score_bucket.alias("step"))
        .join(_deduplicate_labels(labels), "doc_id")
        .groupBy("lang", "step")
        .agg(F.sum(2 * toxic - 1).alias("surplus"))
        .groupBy("lang")
        .agg(collect_list(struct("step", "surplus")).alias("histogram"))
    )
    # Raising the threshold past a row adds an error if it is toxic and removes one if it is clean.
    added_errors = aggregate(
        F.filter("histogram", lambda bucket: bucket["step"] < step),
        lit(0.0),
        lambda acc, bucket: acc + bucket["surplus"],
    )
    threshold = step / _THRESHOLD_STEPS
    cost = added_errors + _ERRORS_PER_UNIT_MOVED * F.abs(threshold - DEFAULT_THRESHOLD)
    return (
        histograms_df.withColumn(
            "step", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang")
        .agg(min_by(threshold, struct(cost, step)).alias("threshold"))
    )


def with_verdicts(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the ``threshold`` for each row's ``lang`` and a ``rejected`` flag (score >= threshold).

    A null, missing or uncalibrated language uses the default threshold. Existing columns with
    these two names are replaced; other columns are preserved.
    """
    packed_df = scored.select(struct("*").alias("doc"), _language(scored))
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return unpack_with_results(
        packed_df.join(materialize(thresholds, "thresholds"), "lang", "left"),
        {"threshold": threshold, "rejected": col("doc.score") >= threshold},
    )


def classify(docs: DataFrame, labels: DataFrame, keep_text: bool = True) -> DataFrame:
    """Train, score each row once, then calibrate and apply thresholds. Ignores holdout labels."""
    non_holdout_df = labels.where(~is_held_out(col("doc_id")))
    is_calibration = (
        pmod(F.hash(col("doc_id").cast("string")), lit(_CALIBRATION_ONE_IN)) == 0
    )
    scored = with_scores(docs, fit_network(docs, non_holdout_df.where(~is_calibration)))
    scored = materialize(
        scored if keep_text else scored.drop("text"), "toxicity-scores"
    )
    return with_verdicts(
        scored, calibrate(scored, non_holdout_df.where(is_calibration))
    )


def _language(rows: DataFrame) -> Column:
    return (col("lang") if "lang" in rows.columns else lit(None).cast("string")).alias(
        "lang"
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    is_toxic = (col("toxic").cast("int") != 0).cast("int")
    valid_df = labels.select("doc_id", is_toxic.alias("toxic")).dropna()
    return valid_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
