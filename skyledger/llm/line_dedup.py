"""Removing passages that the corpus has already had, by overlapping windows of lines, with built-in functions only.

Only hashes and positions are shuffled to find the repeats. The first occurrence of a window is an aggregate, so
a window that most documents share shrinks before the shuffle, and it is salted when it is joined back.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.corpus import (
    document_key,
    pack_rows,
    select_once,
    unpack_rows,
    sanitised_text,
)
from skyledger.operators.skew import join_lookup
from skyledger.sources.folders import materialize

_PADDING = " \t\r"


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = 3, report: bool = True
) -> DataFrame:
    """Remove from `text` every line that lies in a later occurrence of `window_lines` consecutive lines.

    Occurrences are ordered by id, with null ids last, and then by position, so repeats inside a document count too.
    Different texts under one id are ordered by their hash, and copies of a document all get the same result.
    Lines are compared without the spaces around them. Blank lines are no part of a window, but go with one that
    encloses them. Every row stays: null and short texts are unchanged, and one that loses all lines is empty.

    `report` adds `removed_lines`, and `removed_spans` with the `first` and `last` line of each stretch, from 1.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    windows = materialize(_hash_line_windows(docs, window_lines))
    occurrence = F.struct("key", "first")
    counted = windows.groupBy("low", "high").agg(
        F.min(occurrence).alias("earliest"), F.count("*").alias("count")
    )
    repeated = materialize(counted.filter(F.col("count") > 1).drop("count"))
    later = join_lookup(windows, repeated, ["low", "high"], ["key", "first"]).filter(
        occurrence != F.col("earliest")
    )
    covered = later.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("first", "last"))).alias("covered")
    )
    removals = materialize(
        covered.select("key", _merge_spans(F.col("covered")).alias("spans"))
    )

    text = F.col("row.text").cast("string")
    spans = F.col("spans")
    # The removals grow with the corpus, so they are never broadcast. Hashing them spares the texts a sort.
    rows = select_once(
        pack_rows(docs).join(removals.hint("shuffle_hash"), "key", "left"),
        row=F.col("row"),
        spans=F.coalesce(spans, F.array()),
        lines=F.when(spans.isNotNull(), F.split(text, "\n")),
    )
    results = {
        "text": F.when(
            F.size(spans) > 0, _remove_spans(F.col("lines"), spans)
        ).otherwise(text)
    }
    if report:
        removed = F.aggregate(
            spans,
            F.lit(0),
            lambda total, span: total + span["last"] - span["first"] + 1,
        )
        results |= {"removed_lines": removed, "removed_spans": spans}
    return unpack_rows(rows, results)


def _hash_line_windows(docs: DataFrame, width: int) -> DataFrame:
    """Each window's `first` and `last` line, and a hash in two halves: 64 bits would collide in a large corpus."""
    numbered = F.transform(
        F.split(sanitised_text(), "\n"),
        lambda line, index: F.struct(
            (index + 1).alias("number"), F.btrim(line, F.lit(_PADDING)).alias("text")
        ),
    )
    texts = select_once(
        docs,
        key=document_key(),
        lines=F.filter(numbered, lambda line: line["text"] != ""),
    )
    starts = F.when(
        F.size("lines") >= width, F.sequence(F.lit(0), F.size("lines") - width)
    )
    lines = [F.get("lines", F.col("start") + step) for step in range(width)]
    contents = [line["text"] for line in lines]
    return texts.withColumn("start", F.explode(starts)).select(
        "key",
        lines[0]["number"].alias("first"),
        lines[-1]["number"].alias("last"),
        F.xxhash64(*contents).alias("low"),
        F.xxhash64(F.lit(1), *contents).alias("high"),
    )


def _merge_spans(spans: Column) -> Column:
    """Sorted spans, none inside another, with those that overlap or touch joined into one."""

    def apart(before: Column, after: Column) -> Column:
        return F.coalesce(before["last"] + 1 < after["first"], F.lit(True))

    opening = F.filter(spans, lambda span, index: apart(F.get(spans, index - 1), span))
    closing = F.filter(spans, lambda span, index: apart(span, F.get(spans, index + 1)))
    return F.zip_with(
        opening,
        closing,
        lambda a, b: F.struct(a["first"].alias("first"), b["last"].alias("last")),
    )


def _remove_spans(lines: Column, spans: Column) -> Column:
    """The text of the lines before, between and after the spans."""
    after = F.array_prepend(spans["last"], 0)
    before = F.array_append(spans["first"], F.size(lines) + 1)
    kept = F.zip_with(
        after, before, lambda low, high: F.slice(lines, low + 1, high - low - 1)
    )
    return F.array_join(F.flatten(kept), "\n")
