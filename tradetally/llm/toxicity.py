"""Score documents for toxicity with a convolutional classifier and filter them using per-language thresholds.

The classifier is trained on a bounded sample of labelled documents, with text as its only input. Documents are then
scored in full on the executors without a shuffle, and the thresholds are calibrated on all labelled documents.

`labels` has doc_id and toxic columns. Rows with a null in either are ignored, and conflicting labels resolve to toxic.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradetally.llm.documents import DOC_KEY, key_documents
from tradetally.llm.memory import (
    configure_arrow_batch_size,
    release_memory,
    iter_and_release_memory,
)
from tradetally.llm.text_cnn import TextCnn
from tradetally.operators.joins import broadcast_if_small, join_lookup
from tradetally.sinks.scratch import ScratchSpace, materialize

DEFAULT_THRESHOLD = 0.7
_THRESHOLD_STEPS = 100
# Cost, in misclassifications, per unit of distance from the default. Regularizes thresholds when labels are scarce.
_THRESHOLD_SHIFT_PENALTY = 5


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows_per_label: int = 3000,
    max_bytes_per_label: int = 12 << 20,
) -> TextCnn:
    """Train on untruncated labelled texts, sampled by hash up to the row and byte limits for each label.

    Texts larger than an eighth of the byte limit are excluded so that a few long ones cannot dominate the sample.
    If either class has no examples, the model predicts the smoothed toxic rate, which is 0.5 when there are no labels.
    """
    model = TextCnn.fit(
        *_sample_training_data(docs, labels, max_rows_per_label, max_bytes_per_label)
    )
    release_memory()
    return model


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    max_rows_per_label: int,
    max_bytes_per_label: int,
) -> tuple[pa.Array, np.ndarray, float]:
    """Return the sampled texts, their labels, and the smoothed toxic rate across all labelled documents."""
    keyed_docs = key_documents(docs.select("doc_id", "text"))
    text = F.coalesce(F.make_valid_utf8("row.text"), F.lit(""))
    with ScratchSpace(docs.sparkSession) as scratch:
        labelled_df = keyed_docs.select(
            *DOC_KEY, F.octet_length(text).alias("size")
        ).join(_aggregate_labels(labels), "doc_id")
        labelled_df, prior = scratch.keep_measured(
            labelled_df, (F.count_if("toxic") + 1) / (F.count("*") + 2)
        )
        eligible_df = labelled_df.filter(
            F.col("size") <= max_bytes_per_label // 8
        ).distinct()
        sort_keys = [F.xxhash64(*DOC_KEY), *DOC_KEY]
        clean_df, toxic_df = (
            eligible_df.filter(F.col("toxic") == label)
            .orderBy(*sort_keys)
            .limit(max_rows_per_label)
            for label in (False, True)
        )
        cumulative_bytes = F.sum("size").over(
            Window.partitionBy("toxic").orderBy(*sort_keys)
        )
        sampled_keys = (
            clean_df.union(toxic_df)
            .withColumn("size", cumulative_bytes)
            .filter(F.col("size") <= max_bytes_per_label)
        )
        sample = (
            keyed_docs.join(F.broadcast(sampled_keys), DOC_KEY)
            .select("text_hash", "toxic", text.alias("text"))
            .distinct()
        )
        sample = sample.toArrow().sort_by(
            [("text_hash", "ascending"), ("toxic", "ascending")]
        )
    return (
        sample["text"].combine_chunks(),
        sample["toxic"].to_numpy().astype(np.int8),
        prior,
    )


def score_documents(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Return `DOC_KEY`, `lang` and a toxicity `score` from 0 to 1 for each row. Null texts are scored as empty."""
    configure_arrow_batch_size(docs.sparkSession)
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return iter_and_release_memory(
            pa.array(TextCnn(**broadcast_params.value).scores(texts))
            for texts in batches
        )

    keyed_docs = key_documents(docs.select("doc_id", "text", "lang"))
    return keyed_docs.select(
        *DOC_KEY, "row.lang", score(F.make_valid_utf8("row.text")).alias("score")
    )


def calibrate_thresholds(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """For each `lang` with labels, find the `threshold` that minimizes misclassifications, in steps of 0.01.

    Among thresholds with similar error counts, the closest to the default is chosen. Null is a separate language.
    """
    score_bin = F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    is_toxic = F.col("toxic")
    label_counts = (
        F.count_if(is_toxic).alias("toxic"),
        F.count_if(~is_toxic).alias("clean"),
    )
    histogram = (
        scores.join(_aggregate_labels(labels), "doc_id")
        .groupBy("lang", score_bin)
        .agg(*label_counts)
    )
    candidates = histogram.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
    )
    error_count = F.sum(
        F.when(F.col("step") >= F.col("cut"), F.col("clean")).otherwise(F.col("toxic"))
    )
    threshold = F.col("cut") / _THRESHOLD_STEPS
    cost = error_count + _THRESHOLD_SHIFT_PENALTY * F.abs(threshold - DEFAULT_THRESHOLD)
    costs = candidates.groupBy("lang", "cut").agg(cost.alias("cost"))
    return costs.groupBy("lang").agg(
        F.min_by(threshold, F.struct("cost", -threshold)).alias("threshold")
    )


def classify(
    docs: DataFrame, labels: DataFrame, model: TextCnn | None = None
) -> DataFrame:
    """Return `DOC_KEY`, `lang`, `score`, the language's `threshold` and a `rejected` flag for each row.

    Rows scoring at or above the threshold are rejected, and languages without labels use the default threshold. Texts
    are never truncated, and null texts are scored as empty. Rows with a null or duplicate doc_id are scored normally,
    columns other than doc_id, text and lang are ignored, and empty input yields empty output.
    """
    scores = materialize(score_documents(docs, model or fit_classifier(docs, labels)))
    joined_df = join_lookup(
        scores, materialize(calibrate_thresholds(scores, labels)), ["lang"]
    )
    joined_df = joined_df.withColumn(
        "threshold", F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    )
    return joined_df.withColumn("rejected", F.col("score") >= F.col("threshold"))


def drop_toxic(
    docs: DataFrame, labels: DataFrame, model: TextCnn | None = None
) -> DataFrame:
    """Filter out the rows rejected by `classify`, preserving all input columns."""
    rejected_keys = (
        classify(docs, labels, model).filter("rejected").select(*DOC_KEY).distinct()
    )
    rejected_keys = broadcast_if_small(
        *ScratchSpace.until_exit(docs.sparkSession).keep_counted(rejected_keys)
    )
    return join_lookup(key_documents(docs), rejected_keys, DOC_KEY, "left_anti").select(
        "row.*"
    )


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    return valid_labels.groupBy("doc_id").agg(F.bool_or("toxic").alias("toxic"))
