"""Shared training utilities for the classifiers: bounded sampling of labelled texts, and an Adam optimiser."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.corpus import sanitised_text
from skyledger.sources.folders import materialize


@dataclass(frozen=True)
class Examples:
    """Untruncated texts with 0/1 labels. The `weights` sum to one and restore the pre-sampling class distribution."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def sample_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> Examples:
    """Draw a deterministic stratified sample of the documents labelled 0 or 1, giving each class half of each limit.

    Other labels, null ids, ids with conflicting labels and texts larger than the per-class byte limit are excluded.
    Duplicate documents count once.
    """
    labels_by_doc = labels.filter(F.col(label_col).cast("int").isin(0, 1)).groupBy(
        "doc_id"
    )
    valid_labels = labels_by_doc.agg(
        F.avg(F.col(label_col).cast("int")).alias("label")
    ).filter(F.col("label").isin(0, 1))
    texts = docs.select(
        "doc_id",
        F.xxhash64("doc_id", "text").alias("lot"),
        sanitised_text().alias("text"),
    )
    sizes = texts.select("doc_id", "lot", F.octet_length("text").alias("bytes"))
    labelled = sizes.filter(F.col("bytes") <= max_bytes // 2).join(
        materialize(valid_labels), "doc_id"
    )
    candidates = materialize(labelled.drop("doc_id").distinct())

    class_samples = [
        pa.schema(
            {"lot": pa.int64(), "label": pa.int64(), "weight": pa.float64()}
        ).empty_table()
    ]
    for label, count in candidates.groupBy("label").count().collect():
        class_rows = (
            candidates.filter(F.col("label") == label)
            .orderBy("lot")
            .limit(max_rows // 2)
            .toArrow()
        )
        num_rows = int(
            np.searchsorted(
                np.cumsum(class_rows["bytes"].to_numpy()), max_bytes // 2, side="right"
            )
        )
        columns = [
            class_rows["lot"][:num_rows],
            np.full(num_rows, int(label)),
            np.full(num_rows, count) / num_rows,
        ]
        class_samples.append(pa.table(columns, schema=class_samples[0].schema))
    sampled_keys = F.broadcast(
        docs.sparkSession.createDataFrame(
            pa.concat_tables(class_samples).combine_chunks()
        )
    )
    sample = (
        texts.drop("doc_id")
        .join(sampled_keys, "lot")
        .distinct()
        .toArrow()
        .sort_by("lot")
    )
    weights = sample["weight"].to_numpy()
    return Examples(
        sample["text"].combine_chunks(),
        sample["label"].to_numpy(),
        weights / weights.sum(),
    )


class AdamOptimizer:
    """An Adam optimiser that updates a parameter array in place, using running estimates of the gradient's moments."""

    def __init__(self, parameters: np.ndarray, learning_rate: float | np.ndarray):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.05 * (gradient**2 - self._square)
        scale = np.sqrt(self._square / (1 - 0.95**self._steps)) + 1e-12
        self._parameters -= self._rate / (1 - 0.9**self._steps) * self._mean / scale
