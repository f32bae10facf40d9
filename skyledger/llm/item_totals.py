"""Count items (such as words or byte n-grams) across a corpus and sum per-item values for each document.

The item table grows with the corpus and is heavily skewed: a few items account for most occurrences. The most
frequent items, up to a fixed byte budget, are therefore resolved with a map-side lookup. The rest go through a
join, and none of them is frequent enough to be a hot key.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from skyledger.llm.arrays import list_array, run_sums, text_chunks
from skyledger.llm.corpus import (
    document_key,
    set_default_arrow_batch_size,
    sanitised_text,
)
from skyledger.sources.folders import materialize

# Maps texts to a flat array of items and each text's offsets into that array.
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

LOOKUP_BYTES = 12 * 2**20
_MAX_BUFFERED_COUNTS = 1_500_000


def count_items(
    docs: DataFrame, is_training: Column, split: Splitter, item_type: str
) -> DataFrame:
    """Return each distinct `item` with its count in all rows (`frequency`) and in training rows (`trained`)."""
    set_default_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        sanitised_text().alias("text"), is_training.eqNullSafe(True).alias("training")
    )
    counts = texts.mapInArrow(
        partial(_count_item_batches, split=split),
        f"item {item_type}, frequency bigint, trained bigint",
    )
    return counts.groupBy("item").agg(
        F.sum("frequency").alias("frequency"), F.sum("trained").alias("trained")
    )


def sum_item_values(
    docs: DataFrame, split: Splitter, items: DataFrame, lookup_bytes: int = LOOKUP_BYTES
) -> DataFrame:
    """Return the item count (`n_items`) and the sum of each value column for each document `key`.

    `items` must have exactly one row for every `item` in the documents, with its `frequency`. Its remaining
    columns are the values to sum and must be doubles. It is scanned three times.
    """
    value_cols = [name for name in items.columns if name not in ("item", "frequency")]
    is_frequent = F.col("frequency") > _frequency_threshold(
        items, len(value_cols), lookup_bytes
    )
    frequent = (
        items.filter(is_frequent).select("item", *value_cols).toArrow().combine_chunks()
    )

    texts = docs.select(document_key().alias("key"), sanitised_text().alias("text"))
    schema = StructType(
        [texts.schema["key"], *(items.schema[name] for name in value_cols)]
    )
    schema.add("n_items", "long").add("rare", ArrayType(items.schema["item"].dataType))
    partial_sums = materialize(
        texts.mapInArrow(
            partial(_sum_frequent_items, split=split, frequent=frequent), schema
        )
    )

    rare = partial_sums.select("key", F.explode("rare").alias("item")).join(
        items.filter(~is_frequent), "item"
    )
    terms = partial_sums.select("key", "n_items", *value_cols).unionByName(
        rare.select("key", *value_cols), allowMissingColumns=True
    )
    n_copies = F.count("n_items")
    return terms.groupBy("key").agg(
        F.max("n_items").alias("n_items"),
        *[(F.sum(name) / n_copies).alias(name) for name in value_cols],
    )


def _frequency_threshold(items: DataFrame, value_count: int, budget_bytes: int) -> int:
    """Return a frequency cutoff such that the items above it fit the budget, using a histogram of at most 256 rows."""
    item_bytes = (
        F.octet_length("item") + 4
        if dict(items.dtypes)["item"] == "string"
        else F.lit(8)
    )
    histogram = items.groupBy(F.floor(4 * F.log2("frequency"))).agg(
        F.max("frequency"), F.sum(item_bytes + 8 * value_count)
    )
    for _, max_frequency, bucket_bytes in sorted(histogram.collect(), reverse=True):
        budget_bytes -= bucket_bytes
        if budget_bytes < 0:
            return max_frequency
    return 0


def _count_item_batches(
    batches: Iterator[pa.RecordBatch], split: Splitter
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        for rows in text_chunks(batch["text"]):
            items, offsets = split(batch["text"][rows])
            is_training = np.repeat(
                batch["training"][rows].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            buffer.append(
                _sum_counts(
                    pa.table(
                        {
                            "item": items,
                            "frequency": np.ones_like(is_training),
                            "trained": is_training,
                        }
                    )
                )
            )
            if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                buffer = [_sum_counts(pa.concat_tables(buffer))]
                if len(buffer[0]) > _MAX_BUFFERED_COUNTS / 2:
                    yield from buffer.pop().to_batches()
    if buffer:
        yield from _sum_counts(pa.concat_tables(buffer)).to_batches()


def _sum_counts(counts: pa.Table) -> pa.Table:
    count_cols = ("frequency", "trained")
    sums = counts.group_by("item", use_threads=False).aggregate(
        [(name, "sum") for name in count_cols]
    )
    return pa.table(
        {
            "item": sums["item"],
            **{name: sums[f"{name}_sum"].cast(pa.int64()) for name in count_cols},
        }
    )


def _sum_frequent_items(
    batches: Iterator[pa.RecordBatch], split: Splitter, frequent: pa.Table
) -> Iterator[pa.RecordBatch]:
    values = {
        name: np.append(frequent[name].to_numpy(), 0.0)
        for name in frequent.column_names[1:]
    }
    for batch in batches:
        for rows in text_chunks(batch["text"]):
            items, offsets = split(batch["text"][rows])
            lookup_indices = (
                pc.index_in(items, frequent["item"]).fill_null(-1).to_numpy()
            )
            rare_indices = np.flatnonzero(lookup_indices < 0)
            yield pa.record_batch(
                {
                    "key": batch["key"][rows],
                    **{
                        name: run_sums(column[lookup_indices], offsets)
                        for name, column in values.items()
                    },
                    "n_items": np.diff(offsets),
                    "rare": list_array(
                        items.take(rare_indices), np.searchsorted(rare_indices, offsets)
                    ),
                }
            )
