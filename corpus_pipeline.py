"""Corpus preprocessing pipeline: toxicity filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages except the
last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.corpus import read_corpus, resolve_tokenizer_path
from skyledger.llm.decontamination import drop_contaminated
from skyledger.llm.line_dedup import remove_repeated_lines
from skyledger.llm.pieces import encode_pieces
from skyledger.llm.queries import PIECE_MODEL
from skyledger.llm.simhash import drop_near_duplicates
from skyledger.llm.toxicity import drop_toxic, train_toxicity
from skyledger.sources.folders import new_scratch_folder, temporary_tables


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the corpus labels. Null and empty texts are kept."""
    return drop_toxic(
        docs,
        train_toxicity(
            read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "labels")
        ),
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line spans and recompute `n_chars`. Rows are kept even if all their lines are removed."""
    cleaned = remove_repeated_lines(docs, report=False)
    return (
        cleaned.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else cleaned
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing at least 80% of a benchmark item's 5-word shingles. Null and empty texts are kept."""
    return drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark"), shingle_words=5, threshold=0.8
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize into sampled `piece_ids` (null for null text). `lossless` flags whether they decode back to the text."""
    return encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL), verify=True)


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, writing each stage's output to Parquet for the next stage to read."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        folder = new_scratch_folder(spark)
        with temporary_tables():
            stage(spark, docs, sf_dir).write.parquet(folder.path, mode="append")
        docs = spark.read.parquet(folder.path)
    return docs
