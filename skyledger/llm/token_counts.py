"""Token counts with a digest cache, so that each distinct text is encoded once per tokenizer version."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skyledger.llm.arrays import (
    binary_array,
    run_sums,
    segment_bounds,
    text_bytes,
    text_chunks,
)
from skyledger.llm.corpus import select_once, sanitised_text
from skyledger.operators.skew import join_lookup
from skyledger.sources.folders import Folder, materialize

_LIBRARY_BY_SUFFIX = {".json": "tokenizers", ".model": "sentencepiece"}
_CACHE_COLUMNS = "digest binary, n_tokens bigint"
_WORD_DEDUP_CHUNK_BYTES = 2**24
_BYTES_PER_CALL = 2**16
_LONG_WORD = 2**12
_WORD_BREAKS = " \t\r\n"
_END_OF_LETTERS_OR_DIGITS = re.compile(r"\w(?=\W)|\d(?=\D)|[^\W_](?=_)")


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | Path,
    cache_dir: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return each input row's `doc_id`, with the `n_bytes` and `n_tokens` of its normalised text.

    The file extension selects the library: `tokenizers` for .json and `sentencepiece` for .model. Texts are encoded
    without added special tokens, truncation or padding. Normalisation replaces null with an empty string, repairs
    invalid UTF-8 and then applies `normalise`. Other columns are ignored.

    Text digests are looked up in `cache_dir`, which must be shared by all executors. Only distinct cache misses are
    encoded, and their counts are appended to the cache before this function returns. Each entry is valid
    independently of the others, so partial or repeated appends are safe.
    """
    spark = docs.sparkSession
    tokenizer = TokenizerFile.read(tokenizer_path)
    cache = Folder(spark, str(cache_dir)) / f"tokenizer={tokenizer.version_digest()}"
    cache.create()

    def read_cache() -> DataFrame:
        return spark.read.schema(_CACHE_COLUMNS).parquet(cache.path)

    texts = select_once(
        docs,
        doc_id=F.col("doc_id"),
        text=normalise(sanitised_text()) if normalise else sanitised_text(),
    )
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    digests = materialize(
        texts.select(
            "doc_id", "digest", F.octet_length("text").cast("bigint").alias("n_bytes")
        )
    )
    misses = materialize(
        digests.select("digest").distinct().join(read_cache(), "digest", "left_anti")
    )
    if not misses.isEmpty():
        distinct_texts = texts.groupBy("digest").agg(F.first("text").alias("text"))
        new_counts = distinct_texts.join(misses, "digest", "left_semi").mapInArrow(
            tokenizer.count_batches, _CACHE_COLUMNS
        )
        new_counts.write.parquet(cache.path, mode="append")

    counts = read_cache().groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    return join_lookup(digests, counts, ["digest"], ["doc_id"], "left").select(
        "doc_id", "n_bytes", "n_tokens"
    )


@dataclass(frozen=True)
class TokenizerFile:
    library: str
    content: bytes

    @classmethod
    def read(cls, path: str | Path) -> TokenizerFile:
        path = Path(path)
        if path.suffix not in _LIBRARY_BY_SUFFIX:
            raise ValueError(
                f"a tokenizer file must end in one of {sorted(_LIBRARY_BY_SUFFIX)}: {path}"
            )
        return cls(_LIBRARY_BY_SUFFIX[path.suffix], path.read_bytes())

    def version_digest(self) -> str:
        """Hash the file content with the library name and version. The file name does not affect the digest."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).hexdigest()

    def count_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        count_fn = None
        for batch in batches:
            count_fn = count_fn or self._counter()
            counts = [
                count_fn(batch["text"][chunk])
                for chunk in text_chunks(batch["text"], _WORD_DEDUP_CHUNK_BYTES)
            ]
            yield pa.record_batch(
                {"digest": batch["digest"], "n_tokens": np.concatenate(counts)}
            )

    def _counter(self) -> Callable[[pa.Array], np.ndarray]:
        if self.library == "sentencepiece":
            model = SentencePieceProcessor(model_proto=self.content)
            return lambda texts: _count_by_text(
                texts, lambda batch: model.encode(batch, num_threads=1)
            )
        # Each task has one core, and every extra thread would hold its own cache for the lifetime of the worker.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
        if _encodes_words_independently(tokenizer):
            return partial(_count_by_word, encode=encode, tokenizer=tokenizer)
        return partial(_count_by_text, encode=encode)


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    """Return whether splitting a text between a word and its trailing whitespace leaves the tokens unchanged."""
    if tokenizer.normalizer or not tokenizer.pre_tokenizer:
        return False
    config = json.loads(tokenizer.pre_tokenizer.__getstate__())
    if (
        config["type"] != "ByteLevel"
        or not config["use_regex"]
        or config["add_prefix_space"]
    ):
        return False
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    spans_words = any(set(token.content) & set(_WORD_BREAKS) for token in added_tokens)
    return not spans_words and not any(
        token.lstrip or token.rstrip or token.single_word for token in added_tokens
    )


def _count_by_text(texts: pa.Array, encode: Callable[[list[str]], list]) -> np.ndarray:
    chunks = text_chunks(texts, _BYTES_PER_CALL)
    return np.fromiter(
        (
            len(tokens)
            for chunk in chunks
            for tokens in encode(texts[chunk].to_pylist())
        ),
        np.int64,
    )


def _count_by_word(
    texts: pa.Array, encode: Callable[[list[str]], list], tokenizer: Tokenizer
) -> np.ndarray:
    """Count tokens, encoding each distinct word once. Never split after a byte that may end a whitespace character."""
    can_split = np.zeros((256, 256), bool)
    can_split[:, list(_WORD_BREAKS.encode())] = True
    can_split[
        [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()]
    ] = False
    data, offsets = text_bytes(texts)
    bounds = segment_bounds(data, offsets, can_split)
    words = binary_array(data, bounds).dictionary_encode()
    vocab = words.dictionary.cast(pa.large_string())
    is_long = pc.binary_length(vocab).to_numpy() > _LONG_WORD
    counts = np.zeros(len(vocab), np.int64)
    counts[~is_long] = _count_by_text(vocab.filter(~is_long), encode)
    for index in np.flatnonzero(is_long):
        counts[index] = _count_by_text(
            pa.array(_split_unspaced_text(vocab[index].as_py(), tokenizer)), encode
        ).sum()
    return run_sums(counts[words.indices.to_numpy()], np.searchsorted(bounds, offsets))


def _split_unspaced_text(text: str, tokenizer: Tokenizer) -> Iterator[str]:
    """Split a long text without spaces, such as Chinese or a table, to limit memory use.

    The library uses hundreds of bytes of memory per input byte. Splits occur after a letter or digit, and only where
    the pre-tokenizer also separates the two adjacent characters and no added token contains that pair.
    """
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    start = 0
    match = _END_OF_LETTERS_OR_DIGITS.search(text, _LONG_WORD)
    while match:
        end = match.end()
        pair = text[end - 1 : end + 1]
        if len(tokenizer.pre_tokenizer.pre_tokenize_str(pair)) == 2 and not any(
            pair in token for token in added_tokens
        ):
            yield text[start:end]
            start = end
        match = _END_OF_LETTERS_OR_DIGITS.search(text, max(end, start + _LONG_WORD))
    yield text[start:]
