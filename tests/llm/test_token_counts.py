import hashlib
import random
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skyledger.llm import token_counts
from skyledger.llm.corpus import resolve_tokenizer_path
from skyledger.llm.token_counts import TokenizerFile, count_tokens
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)

BYTE_BPE = "byte_bpe_50k.json"


def make_reference_counter(path):
    if path.suffix == ".model":
        model = SentencePieceProcessor(model_file=str(path))
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_match_reference_tokenizer(strained_spark, tmp_path, name):
    rng = random.Random(4)
    fragments = [
        *"    \n\t\r\x1c\x85\xa0\u2003\u3000\u180e",
        "'s",
        "'",
        "it",
        "é",
        "à",
        "12",
        ".",
        "梦",
        "<|endoftext|>",
    ]
    rows = [(doc_id, "".join(rng.choices(fragments, k=12))) for doc_id in range(3000)]
    rows += [
        *EDGE_CASE_DOCUMENTS,
        (-1, generate_text(1, 50_000)),
        *[(-2, "a common text")] * 1500,
    ]
    reference_counter = make_reference_counter(resolve_tokenizer_path(name))
    expected = [
        (doc_id, len((text or "").encode()), reference_counter(text or ""))
        for doc_id, text in rows
    ]
    counts_df = count_tokens(
        documents(strained_spark, rows), resolve_tokenizer_path(name), str(tmp_path)
    )
    assert collect_sorted_tuples(
        counts_df, "doc_id", "n_bytes", "n_tokens"
    ) == sort_rows(expected)


@pytest.mark.parametrize("long_word", [1, 3, 50])
def test_splits_unspaced_text_only_at_token_boundaries(monkeypatch, long_word):
    monkeypatch.setattr(token_counts, "_LONG_WORD", long_word)
    rng = random.Random(long_word)
    fragments = [
        *"_,.'\n\xa0\x1c²Ⅷ٣\u0301\U0002ebf0梦。🙂",
        "'re",
        "'ll",
        "rain",
        "é",
        "2024",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=length)) for length in [*[12] * 3000, 20_000]
    ] + ["a" * 500]
    batch = pa.record_batch({"digest": [b""] * len(texts), "text": texts})
    (counts_batch,) = TokenizerFile.read(
        resolve_tokenizer_path(BYTE_BPE)
    ).count_batches([batch])
    assert counts_batch["n_tokens"].to_pylist() == list(
        map(make_reference_counter(resolve_tokenizer_path(BYTE_BPE)), texts)
    )


@pytest.mark.parametrize("phrase", ["梦里花落，", "17,k4;", "a1"])
def test_splits_long_unspaced_text_into_small_chunks(phrase):
    chunks = list(
        token_counts._split_unspaced_text(
            phrase * 50_000, Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_BPE)))
        )
    )
    assert "".join(chunks) == phrase * 50_000
    assert max(map(len, chunks)) < 5000


def test_encodes_and_appends_only_distinct_cache_misses(spark, tmp_path):
    def get_counts_and_cache_size(*texts):
        counts_df = count_tokens(
            documents(spark, list(enumerate(texts))),
            resolve_tokenizer_path(BYTE_BPE),
            str(tmp_path),
        )
        return [
            count for _, count in collect_sorted_tuples(counts_df, "doc_id", "n_tokens")
        ], len(pq.read_table(tmp_path))

    assert get_counts_and_cache_size("rain", "rain", None, "") == ([1, 1, 0, 0], 2)
    assert get_counts_and_cache_size("rain", "more rain") == ([1, 2], 3)

    # Seed a fake count to verify that cache hits are not re-encoded.
    (cache_dir,) = tmp_path.iterdir()
    pq.write_table(
        pa.table({"digest": [hashlib.sha256(b"snow").digest()], "n_tokens": [99]}),
        cache_dir / "a.parquet",
    )
    shutil.copy(cache_dir / "a.parquet", cache_dir / "b.parquet")
    assert get_counts_and_cache_size("snow") == ([99], 5)


def test_normalised_texts_share_cache_entry(spark, tmp_path):
    counts_df = count_tokens(
        documents(spark, [(1, "RAIN"), (2, "Rain")]),
        resolve_tokenizer_path(BYTE_BPE),
        tmp_path,
        F.lower,
    )
    assert (
        collect_sorted_tuples(counts_df, "n_tokens"),
        len(pq.read_table(tmp_path)),
    ) == ([(1,), (1,)], 1)


def test_truncation_and_padding_change_version_digest_but_not_counts(spark, tmp_path):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_BPE)))
    tokenizer.enable_truncation(2)
    tokenizer.enable_padding(length=2)
    tokenizer.save(str(tmp_path / BYTE_BPE))
    modified, original = map(
        TokenizerFile.read, (tmp_path / BYTE_BPE, resolve_tokenizer_path(BYTE_BPE))
    )
    assert modified.version_digest() != original.version_digest()
    counts_df = count_tokens(
        documents(spark, [(1, "a"), (2, "a,b,c")]),
        tmp_path / BYTE_BPE,
        tmp_path / "cache",
    )
    assert collect_sorted_tuples(counts_df, "n_tokens") == [(1,), (5,)]
