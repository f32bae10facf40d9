"""Sample SentencePiece segmentations for subword regularisation and decode them losslessly.

The possible segmentations of a text form a lattice. Forward filtering sums the path weights up to each position,
and backward sampling then draws a full path in proportion to its weight. The lattice splits into independent
segments at byte boundaries that no piece can span, so a task filters each distinct segment once and samples every
occurrence. Very long segments are filtered in windows to bound the lattice size.
Random draws depend only on the row key and byte position, so they are deterministic across partitionings and retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from skyledger.llm.arrays import (
    CHUNK_BYTES,
    binary_array,
    list_array,
    list_values,
    lengths_to_offsets,
    positions_in_runs,
    splitmix64,
    segment_bounds,
    slices_within_budget,
    wrap_texts,
    text_bytes,
    text_chunks,
)
from skyledger.llm.corpus import set_default_arrow_batch_size

_SPACE_MARK = "▁"
_SEGMENT_BYTES_PER_BATCH = 2**20
_LATTICE_BYTES = 2**17


def encode_pieces(
    docs: DataFrame,
    model_file: str | Path,
    alpha: float = 0.5,
    seed: int = 0,
    verify: bool = False,
) -> DataFrame:
    """Add `piece_ids`, a segmentation sampled with probability proportional to its likelihood to the power `alpha`.

    `alpha=0` samples uniformly, and a large `alpha` gives the most likely segmentation. Sampling is deterministic
    given `doc_id` and `seed`, so duplicate rows get the same result, as do equal texts with null ids; use a
    different seed for each epoch. Texts are not normalised. Null text yields null and empty text an empty array.
    With `verify`, the task also decodes the ids and adds `lossless`, which is true if the text round-trips.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    vocabulary = Vocabulary.load(model_file)

    @F.arrow_udf("struct<piece_ids: array<int>, lossless: boolean>")
    def encode(texts: pa.Array, row_seeds: pa.Array) -> pa.Array:
        filled = texts.fill_null("")
        seeds = row_seeds.to_numpy().view(np.uint64)
        encoded = []
        for rows in text_chunks(filled):
            ids = vocabulary.sample(filled[rows], seeds[rows], alpha)
            lossless = (
                pc.equal(vocabulary.decode(ids), filled[rows])
                if verify
                else pa.nulls(len(ids), pa.bool_())
            )
            ids = pa.ListArray.from_arrays(
                ids.offsets, ids.values, mask=texts[rows].is_null()
            )
            encoded.append(
                pa.StructArray.from_arrays([ids, lossless], ["piece_ids", "lossless"])
            )
        return pa.concat_arrays(encoded)

    text = F.make_valid_utf8(F.col("text").cast("string"))
    encoded = docs.withColumn(
        "piece_ids",
        encode(text, F.xxhash64(F.col("doc_id").cast("string"), F.lit(seed))),
    )
    fields = ["piece_ids", "lossless"] if verify else ["piece_ids"]
    return encoded.withColumns({name: F.col("piece_ids")[name] for name in fields})


def decode_pieces(df: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode `piece_ids` into a `text` column, which is null where `piece_ids` is null.

    Control pieces, null elements and out-of-vocabulary ids are skipped. Invalid UTF-8 is replaced with U+FFFD.
    """
    vocabulary = Vocabulary.load(model_file)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        chunks = slices_within_budget(list_values(ids)[1], CHUNK_BYTES)
        texts = pa.concat_arrays([vocabulary.decode(ids[rows]) for rows in chunks])
        return pc.if_else(ids.is_valid(), texts.cast(pa.binary()), None)

    return df.withColumn("text", F.make_valid_utf8(decode("piece_ids").cast("string")))


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces as byte strings, with a trie that matches them in reverse byte order."""

    spellings: pa.Array
    log_probabilities: np.ndarray
    byte_pieces: np.ndarray
    prefix: str
    can_cut: np.ndarray
    # Trie transition `i` has key `state * 256 + byte`, leads to state `i + 1` and matches `step_pieces[i]` unless -1.
    steps: pd.Index
    step_pieces: np.ndarray

    @classmethod
    def load(cls, model_file: str | Path) -> Vocabulary:
        model = SentencePieceProcessor(model_file=str(model_file))
        byte_pieces = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_pieces)):
            raise ValueError(
                f"{model_file} has no byte fallback, so it cannot encode every text without loss"
            )
        piece_texts = [b""] * len(model)
        transitions, piece_by_state = {}, {}
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for piece_id in range(len(model)):
            if model.is_byte(piece_id):
                piece_texts[piece_id] = bytes([byte_pieces.index(piece_id)])
            elif not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                # A literal U+2581 in the input then matches no piece, so byte fallback keeps it distinct from a space.
                piece_texts[piece_id] = (
                    model.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
                )
                state = 0
                for byte in reversed(piece_texts[piece_id]):
                    state = transitions.setdefault(
                        state * 256 + byte, len(transitions) + 1
                    )
                piece_by_state[state] = piece_id
                for pair in pairwise(piece_texts[piece_id]):
                    can_split[pair] = False
        return cls(
            pa.array(piece_texts, pa.large_binary()),
            _log_probabilities(np.array(model.get_score(list(range(len(model)))))),
            np.array(byte_pieces, np.int32),
            " " if model.normalize("a").startswith(_SPACE_MARK) else "",
            can_split,
            pd.Index(list(transitions)),
            np.array(
                [piece_by_state.get(state, -1) for state in transitions.values()],
                np.int32,
            ),
        )

    def sample(
        self,
        texts: pa.Array,
        seeds: np.ndarray,
        alpha: float,
        lattice_bytes: int = _LATTICE_BYTES,
    ) -> pa.ListArray:
        """Sample one sequence of piece ids per text. `lattice_bytes` bounds memory use without affecting the result."""
        data, offsets = text_bytes(
            pc.if_else(pc.equal(texts, ""), texts, wrap_texts(texts, self.prefix, ""))
        )
        bounds = segment_bounds(data, offsets, self.can_cut)
        counter_bases = np.repeat(
            seeds - offsets[:-1].astype(np.uint64),
            np.diff(np.searchsorted(bounds, offsets)),
        )
        piece_ending_at = np.full(len(data), -1, np.int32)
        for batch in slices_within_budget(bounds, _SEGMENT_BYTES_PER_BATCH):
            segments = binary_array(data, bounds)[batch].dictionary_encode()
            segment_ids = segments.indices.to_numpy()
            stops = bounds[1:][batch]
            bases = counter_bases[batch]
            for chunk in text_chunks(segments.dictionary, lattice_bytes):
                occurrences = np.flatnonzero(
                    (segment_ids >= chunk.start) & (segment_ids < chunk.stop)
                )
                chunk_data, _ = text_bytes(segments.dictionary[chunk])
                if len(chunk_data) <= lattice_bytes:
                    lattice = _Lattice.filter_forward(
                        self, segments.dictionary[chunk], alpha
                    )
                    nodes = lattice.last_nodes[segment_ids[occurrences] - chunk.start]
                    lattice.sample_backward(
                        nodes,
                        stops[occurrences] - 1,
                        bases[occurrences],
                        piece_ending_at,
                    )
                else:
                    starts = stops[occurrences] - len(chunk_data)
                    for start, base in zip(
                        starts, bases[occurrences] + starts.view(np.uint64)
                    ):
                        piece_ending_at[start : start + len(chunk_data)] = (
                            self._sample_run(chunk_data, base, alpha, lattice_bytes)
                        )
        ends = np.flatnonzero(piece_ending_at >= 0)
        return list_array(piece_ending_at[ends], np.searchsorted(ends, offsets))

    def _sample_run(
        self, segment: np.ndarray, base: np.uint64, alpha: float, window_bytes: int
    ) -> np.ndarray:
        """Sample one long segment and return the id of the piece ending at each byte, or -1 if there is none.

        Each window's lattice is discarded before the backward pass reaches it, so a piece is sampled at every node
        up front. Backtracking from the end then keeps only the pieces on the path.
        """
        lengths = pc.binary_length(self.spellings).to_pylist()
        sampled_ids = np.full(len(segment), -1, np.int32)
        overlap_log_totals = np.zeros(0)
        high = 0
        while high < len(segment):
            low = high - len(overlap_log_totals)
            high = min(high + window_bytes, len(segment))
            while high < len(segment) and segment[high] & 0xC0 == 0x80:
                high += 1
            lattice = _Lattice.filter_forward(
                self,
                binary_array(segment, np.array([low, high])),
                alpha,
                overlap_log_totals,
            )
            nodes = np.flatnonzero(np.diff(lattice.first_edges))
            sampled_ids[low + nodes] = lattice.pieces[
                lattice.draw_edges(nodes, base + (low + nodes).view(np.uint64))
            ]
            overlap_log_totals = lattice.log_totals[-max(lengths) :]

        on_path = np.zeros(len(segment), bool)
        end = len(segment) - 1
        while end >= 0:
            on_path[end] = True
            end -= lengths[sampled_ids[end]]
        return np.where(on_path, sampled_ids, -1)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = list_values(id_lists)
        in_vocabulary = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(self.spellings))
        )
        data, piece_offsets = text_bytes(
            self.spellings.take(pc.if_else(in_vocabulary, ids, None)).fill_null(b"")
        )
        texts = binary_array(data, piece_offsets[offsets])
        unprefixed = pc.binary_replace_slice(texts, 0, len(self.prefix), b"")
        return pc.if_else(pc.starts_with(texts, self.prefix), unprefixed, texts)

    def pieces_ending(
        self, data: np.ndarray, ends: np.ndarray, max_lengths: np.ndarray
    ) -> list[np.ndarray]:
        """Find all pieces that end at `ends` and fit `max_lengths`. Return indices into `ends`, lengths and ids."""
        is_char_start = data & 0xC0 != 0x80
        char_indices = np.cumsum(is_char_start) - 1
        has_piece = np.zeros(len(data), bool)
        matches = []
        active = np.arange(len(ends), dtype=np.int32)
        states = np.zeros(len(ends), np.int64)
        length = 1
        while len(active):
            transitions = self.steps.get_indexer(
                states * 256 + data[ends[active] - (length - 1)]
            )
            pieces = np.where(transitions >= 0, self.step_pieces[transitions], -1)
            matched = active[pieces >= 0]
            matches.append(
                (matched, np.full(len(matched), length, np.int32), pieces[pieces >= 0])
            )
            last_chars = char_indices[ends[matched]]
            has_piece[
                last_chars[last_chars == char_indices[ends[matched] - (length - 1)]]
            ] = True
            can_extend = (transitions >= 0) & (max_lengths[active] > length)
            active = active[can_extend]
            states = transitions[can_extend] + 1
            length = length + 1
        fallbacks = np.flatnonzero(~has_piece[char_indices[ends]]).astype(np.int32)
        matches.append(
            (
                fallbacks,
                np.ones(len(fallbacks), np.int32),
                self.byte_pieces[data[ends[fallbacks]]],
            )
        )
        columns = [np.concatenate(column) for column in zip(*reversed(matches))]
        sort_order = np.argsort(columns[0], kind="stable")
        return [column[sort_order] for column in columns]


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Return unigram scores unchanged. BPE scores are only ranks, so derive log probabilities from Zipf's law."""
    if (scores != np.round(scores)).any():
        return scores
    weights = 1 / np.arange(1, len(scores) + 1)
    return np.log(weights / weights.sum())


@dataclass(frozen=True)
class _Lattice:
    """Segmentation lattice for a batch of segments: one node per byte, with an incoming edge per piece ending there."""

    last_nodes: np.ndarray
    first_edges: np.ndarray
    pieces: np.ndarray
    lengths: np.ndarray
    # Source node of each edge, or -1 at the start of a segment.
    sources: np.ndarray
    # Cumulative sampling thresholds: a random 32-bit value selects the node's first edge whose limit exceeds it.
    limits: np.ndarray
    log_totals: np.ndarray

    @classmethod
    def filter_forward(
        cls,
        vocabulary: Vocabulary,
        segments: pa.Array,
        alpha: float,
        overlap_log_totals: Sequence[float] = (),
    ) -> _Lattice:
        """Build the lattice and run the forward pass. Nodes are numbered by depth to vectorise across segments.

        Consecutive windows of a segment overlap. Nodes in the overlap take `overlap_log_totals` and have no edges.
        """
        data, offsets = text_bytes(segments)
        depths = positions_in_runs(offsets)
        node_to_byte = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        byte_to_node = np.empty(len(data), np.int32)
        byte_to_node[node_to_byte] = np.arange(len(data))
        max_lengths = depths[node_to_byte] + 1
        overlap = len(overlap_log_totals)
        targets, lengths, pieces = vocabulary.pieces_ending(
            data, node_to_byte[overlap:], max_lengths[overlap:]
        )
        targets += overlap
        sources = np.where(
            lengths < max_lengths[targets],
            byte_to_node[node_to_byte[targets] - lengths],
            -1,
        )
        first_edges = lengths_to_offsets(np.bincount(targets, minlength=len(data)))

        # Nodes inside a character that has its own piece are unreachable. The extra last total is for the start node.
        reachable = np.flatnonzero(np.diff(first_edges))
        log_weights = alpha * vocabulary.log_probabilities[pieces]
        log_totals = np.zeros(len(data) + 1)
        log_totals[:overlap] = overlap_log_totals
        for low, high in pairwise(
            np.unique(lengths_to_offsets(np.bincount(max_lengths[reachable]))).tolist()
        ):
            nodes = reachable[low:high]
            edges = slice(first_edges[nodes[0]], first_edges[nodes[-1] + 1])
            log_weights[edges] += log_totals[sources[edges]]
            log_totals[nodes] = np.logaddexp.reduceat(
                log_weights[edges], first_edges[nodes] - edges.start
            )

        # Integer sums are exact, so the thresholds do not depend on the other segments in the batch.
        cumulative = lengths_to_offsets(
            (np.exp(log_weights - log_totals[targets]) * 2**32).astype(np.int64)
        )
        limits = cumulative[1:] - cumulative[first_edges[targets]]
        limits[first_edges[reachable + 1] - 1] = 2**32
        return cls(
            byte_to_node[offsets[1:] - 1],
            first_edges,
            pieces,
            lengths,
            sources,
            limits,
            log_totals[:-1],
        )

    def draw_edges(self, nodes: np.ndarray, counters: np.ndarray) -> np.ndarray:
        """Sample one incoming edge per node, in proportion to the weight of the paths through that edge."""
        draws = (splitmix64(counters) >> np.uint64(32)).view(np.int64)
        edges = self.first_edges[nodes]
        pending = np.flatnonzero(draws >= self.limits[edges])
        while len(pending):
            edges[pending] += 1
            pending = pending[draws[pending] >= self.limits[edges[pending]]]
        return edges

    def sample_backward(
        self, nodes: np.ndarray, ends: np.ndarray, bases: np.ndarray, out: np.ndarray
    ) -> None:
        """Sample paths back from `nodes` at byte positions `ends`, writing each piece id to `out` at its last byte."""
        while len(nodes):
            edges = self.draw_edges(nodes, bases + ends.view(np.uint64))
            out[ends] = self.pieces[edges]
            active = np.flatnonzero(self.sources[edges] >= 0)
            edges = edges[active]
            nodes = self.sources[edges]
            ends = ends[active] - self.lengths[edges]
            bases = bases[active]
