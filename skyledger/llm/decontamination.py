"""Benchmark contamination detection by MinHash containment search, using only built-in functions.

An item's containment in a document is the fraction of its distinct word shingles that appear in the document. Jaccard
similarity is unsuitable because it tends to zero as the document grows. Instead, each item is indexed by a sketch of
its smallest shingle hashes, and the fraction of the sketch found among a document's hashes estimates the containment.

Items are partitioned by size, in powers of two. A partition's sketches are longer than the number of shingles that
may be missing from a match of its largest item, so a true match always hits its sketch and there are no false
negatives. A document probes only hashes up to the maximum indexed hash of the partitions whose items it is large
enough to contain. Candidate pairs with enough hits are then verified against the actual shingles.

Shingles shared by many items, such as those of a common instruction, rank last in a sketch regardless of their hash.
Otherwise, one such shingle would pair every document containing it with all of those items.

A Bloom filter precedes each exact join, so only probable hits and probable candidate documents are shuffled.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from skyledger.llm.bloom import BloomFilter
from skyledger.llm.corpus import (
    document_key,
    pack_rows,
    select_once,
    unpack_rows,
    sanitised_text,
)
from skyledger.operators.skew import join_lookup
from skyledger.sources.folders import materialize

_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"
# A true match has at least this many sketch hits, so a single boilerplate phrase does not make a document a candidate.
_GUARANTEED_HITS = 2
_MANY_ITEMS = 8


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return one row per document and benchmark item (`item_id`, `text`) with containment of at least `threshold`.

    Output columns are `doc_id`, `item_id`, `shared_shingles`, `item_shingles` and `containment`. Words are lowercased
    runs of letters and digits, so matching ignores case, punctuation and line breaks. An item with fewer than
    `shingle_words` words must appear in full. Texts with no words never match, and duplicate documents or items
    produce a single row.
    """
    matches = _find_matches(docs, benchmark, shingle_words, threshold)
    containment = (F.col("shared_shingles") / F.col("item_shingles")).alias(
        "containment"
    )
    return matches.select(
        "key.doc_id", "item.item_id", "shared_shingles", "item_shingles", containment
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return the rows for which `find_contamination` finds no match, preserving duplicates."""
    contaminated = materialize(
        _find_matches(docs, benchmark, shingle_words, threshold)
        .select("key")
        .distinct()
    )
    packed_docs = pack_rows(docs)
    bloom_filter = BloomFilter(contaminated, F.xxhash64("key"))
    false_positives = bloom_filter.possible(packed_docs).join(
        contaminated, "key", "left_anti"
    )
    return unpack_rows(
        bloom_filter.impossible(packed_docs).unionByName(false_positives)
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    items = materialize(_shingled_items(benchmark, shingle_words, threshold))
    index = materialize(_build_sketches(items))
    # Safe to collect: one partition per power of two, plus one per item length shorter than a full shingle.
    partitions = (
        index.groupBy("width", "size_limit")
        .agg(
            F.min("needed").alias("fewest_needed"), F.max("hash").alias("deepest_hash")
        )
        .collect()
    )
    widths = sorted({partition.width for partition in partitions}) or [shingle_words]
    texts = docs.select(document_key().alias("key"), "text")
    candidates = materialize(
        _find_candidate_pairs(_shingle_rows(texts, widths), index, partitions)
    )

    candidate_texts = BloomFilter(candidates, F.xxhash64("key")).possible(texts)
    shingle_filter = BloomFilter(
        items.select(F.explode(_shingle_hashes()).alias("hash")), F.col("hash")
    )
    doc_shingles = shingle_filter.possible(
        _shingle_rows(candidate_texts, widths)
    ).select("key", "shingle")
    item_shingles = candidates.join(items, "item").select(
        "key",
        "item",
        "needed",
        F.size("shingles").alias("item_shingles"),
        F.explode("shingles").alias("shingle"),
    )
    return (
        item_shingles.join(doc_shingles.distinct(), ["key", "shingle"], "left_semi")
        .groupBy("key", "item", "needed", "item_shingles")
        .agg(F.count("*").alias("shared_shingles"))
        .filter(F.col("shared_shingles") >= F.col("needed"))
    )


def _shingled_items(
    benchmark: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    def min_overlap(size: Column) -> Column:
        return F.ceil(size * F.lit(Decimal(str(threshold)))).cast("int")

    tokenized = (
        benchmark.select("item_id", _words().alias("words"))
        .filter(F.size("words") > 0)
        .distinct()
    )
    shingled = tokenized.withColumn(
        "width", F.least(F.size("words"), F.lit(shingle_words))
    ).select(
        F.struct("item_id", F.xxhash64("words").alias("text_hash")).alias("item"),
        "width",
        F.array_distinct(
            F.transform(F.sequence(F.lit(1), _shingle_count()), _shingle_at)
        ).alias("shingles"),
    )
    size = F.size("shingles")
    size_limit = F.pow(2, F.ceil(F.log2(size))).cast("int")
    sketch_limit = size_limit - min_overlap(size_limit) + _GUARANTEED_HITS
    return shingled.withColumns(
        {
            "size_limit": size_limit,
            "needed": min_overlap(size),
            "sketch_size": F.least(size, sketch_limit),
        }
    )


def _build_sketches(items: DataFrame) -> DataFrame:
    """Return a `slot` and `hash` row per sketch entry. A match misses at most the item's allowed number of shingles."""
    min_hits = (F.col("sketch_size") - (F.size("shingles") - F.col("needed"))).alias(
        "fewest_hits"
    )
    hashes = items.select(
        "*", min_hits, F.explode(_shingle_hashes()).alias("hash")
    ).drop("shingles")
    frequent = materialize(
        hashes.groupBy("hash").count().filter(F.col("count") >= _MANY_ITEMS)
    )
    window = Window.partitionBy("item").orderBy(F.asc_nulls_first("count"), "hash")
    ranked = join_lookup(hashes, frequent, ["hash"], ["item"], "left").withColumn(
        "slot", F.row_number().over(window)
    )
    return ranked.filter("slot <= sketch_size").drop("count")


def _find_candidate_pairs(
    shingles: DataFrame, index: DataFrame, partitions: Sequence[Row]
) -> DataFrame:
    """Return the (`key`, `item`) pairs that reach the item's minimum number of sketch hits."""
    max_hash_cases = [
        F.when(
            (F.col("width") == part.width) & (F.col("count") >= part.fewest_needed),
            part.deepest_hash,
        )
        for part in sorted(partitions, key=lambda part: -part.deepest_hash)
    ]
    probes = shingles.filter(F.col("hash") <= F.coalesce(*max_hash_cases, F.lit(None)))
    hits = (
        BloomFilter(index, F.col("hash"))
        .possible(probes.select("key", "hash"))
        .join(index, "hash")
    )
    hit_counts = hits.groupBy("key", "item", "fewest_hits").agg(
        F.count_distinct("slot").alias("hits")
    )
    return hit_counts.filter(F.col("hits") >= F.col("fewest_hits")).select(
        "key", "item"
    )


def _shingle_rows(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode texts into a row per `shingle` and `width`, with its `hash`, document `key` and shingle `count`."""
    tokenized = select_once(texts, key=F.col("key"), words=_words()).withColumn(
        "width", F.explode(F.lit(list(widths)))
    )
    starts = F.when(_shingle_count() > 0, F.sequence(F.lit(1), _shingle_count()))
    shingles = tokenized.withColumn("start", F.explode(starts)).select(
        "key",
        "width",
        _shingle_count().alias("count"),
        _shingle_at(F.col("start")).alias("shingle"),
    )
    return shingles.withColumn("hash", F.xxhash64("shingle"))


def _shingle_hashes() -> Column:
    return F.transform("shingles", lambda shingle: F.xxhash64(shingle))


def _words() -> Column:
    return F.regexp_extract_all(F.lower(sanitised_text()), F.lit(_WORD_PATTERN), 0)


def _shingle_count() -> Column:
    return F.size("words") - F.col("width") + 1


def _shingle_at(start: Column) -> Column:
    return F.concat_ws(" ", F.slice("words", start, F.col("width")))
