"""Predefined jobs over a corpus directory with `documents`, `labels`, `benchmark` and `embeddings` Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.context_tree import score_texts
from skyledger.llm.corpus import in_fold, read_corpus, resolve_tokenizer_path
from skyledger.llm.decontamination import find_contamination
from skyledger.llm.line_dedup import remove_repeated_lines
from skyledger.llm.pieces import encode_pieces
from skyledger.llm.quality import score_quality, train_quality
from skyledger.llm.simhash import find_near_duplicates
from skyledger.llm.token_counts import count_tokens
from skyledger.llm.top_k import top_k_inner_products
from skyledger.llm.toxicity import score_toxicity, train_toxicity
from skyledger.llm.word_baseline import score_words
from skyledger.sources.folders import new_job_folder

PIECE_MODEL = "piece_bpe_32k.model"


def sampled_pieces(
    spark: SparkSession, data_dir: str, seed: int = 0, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample one segmentation per document and check that it decodes back to the original text."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    encoded = encode_pieces(
        docs, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir), seed=seed, verify=True
    )
    return encoded.select(
        "doc_id",
        "piece_ids",
        F.array_size("piece_ids").cast("bigint").alias("n_pieces"),
        "lossless",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a byte-level model and a word-frequency baseline, both trained on four of five folds."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(5, 1)
    scores = score_texts(docs, ~held_out).join(score_words(docs, ~held_out), "key")
    baseline_cols = ["n_tokens", "n_known", "train_tokens", "base_score"]
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        *baseline_cols,
        "score",
        "n_bytes",
        "bits_per_byte"
    )


def best_matches(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """For every twentieth vector, find the top `k` other vectors by fixed-point inner product."""

    def to_fixed_point(component: Column) -> Column:
        scaled = component.cast("double") * 64
        return F.when(F.abs(scaled) < float("inf"), F.floor(scaled))

    vectors = read_corpus(spark, data_dir, "embeddings").withColumn(
        "embedding", F.transform("embedding", to_fixed_point)
    )
    return top_k_inner_products(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k)


BEST_MATCHES_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Score each document for toxicity, holding out one of five folds from training."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(5, 0)
    model = train_toxicity(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(
        score_toxicity(docs, model), F.col("toxicity"), held_out, threshold
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document for quality, holding out one of four folds from training."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(4, 2)
    model = train_quality(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(
        score_quality(docs, model), F.col("quality"), held_out, threshold
    )


def _select_predictions(
    scored: DataFrame, score: Column, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (score >= threshold).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the benchmark items that each document contains."""
    return find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )


BENCHMARK_LEAKS_SQL = r"""
WITH item_words AS (
    SELECT DISTINCT item_id, regexp_extract_all(lower(text), '[\p{L}\p{N}\p{M}]+') AS words,
        least(len(words), 5) AS width
    FROM benchmark WHERE width > 0 AND text IS NOT NULL
), items AS (
    SELECT *, count(*) OVER (PARTITION BY item_id, words)::INT AS item_shingles FROM (
        SELECT DISTINCT item_id, words, array_to_string(words[start:start + width - 1], ' ') AS shingle
        FROM item_words, unnest(generate_series(1, len(words) - width + 1)) AS starts(start))
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        generate_series(1, len(words) - width + 1), lambda i: array_to_string(words[i:i + width - 1], ' '))) AS shingle
    FROM (SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{N}\p{M}]+') AS words FROM documents),
        (SELECT DISTINCT width FROM item_words)
)
SELECT doc_id, item_id, count(*) AS shared_shingles, item_shingles, count(*) / item_shingles AS containment
FROM shingles JOIN items USING (shingle)
GROUP BY doc_id, item_id, words, item_shingles HAVING 5 * count(*) >= 4 * item_shingles
"""


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count tokens per document and flag documents over the context limit. Pass `cache_dir` to reuse cached counts."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    counts = count_tokens(
        read_corpus(spark, data_dir),
        tokenizer_path,
        cache_dir or new_job_folder(spark, "token-counts").path,
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    groups = find_near_duplicates(
        read_corpus(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the three-line passages that appear earlier in the corpus."""
    return remove_repeated_lines(read_corpus(spark, data_dir).select("doc_id", "text"))
