"""A baseline for language-model scores: a word unigram model with additive smoothing."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import binary_array, split_lowercase_words, text_bytes
from skyledger.llm.item_totals import LOOKUP_BYTES, count_items, sum_item_values
from skyledger.sources.folders import materialize


def score_words(
    docs: DataFrame, is_training: Column, lookup_bytes: int = LOOKUP_BYTES
) -> DataFrame:
    """Return `n_tokens`, `n_known` (seen in training), `train_tokens` and the log10 `base_score` per document `key`.

    Tokens are the words, with A-Z lowercased, plus one end token; a null or empty text has only the end token. A
    pseudocount of 0.5 is added to each distinct training token and to a single unknown token. Duplicate documents
    share one output row.
    """
    counts = materialize(count_items(docs, is_training, _tokenize, "string"))
    train_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("trained"), F.lit(0)), F.count_if(F.col("trained") > 0)
    ).first()
    model = counts.select(
        "item",
        "frequency",
        (F.col("trained") > 0).cast("double").alias("n_known"),
        F.log10(
            (F.col("trained") + 0.5) / (train_tokens + 0.5 * (vocab_size + 1))
        ).alias("base_score"),
    )
    return sum_item_values(docs, _tokenize, model, lookup_bytes).select(
        "key",
        F.col("n_items").alias("n_tokens"),
        F.col("n_known").cast("bigint"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text into words and append an end token: the empty string, which cannot collide with a word."""
    words, offsets = split_lowercase_words(texts)
    data, bounds = text_bytes(words)
    tokens = binary_array(data, np.insert(bounds, offsets[1:], bounds[offsets[1:]]))
    return tokens.cast(pa.string()), offsets + np.arange(len(offsets))
