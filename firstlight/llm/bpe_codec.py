"""Vectorized byte-level BPE using speculative encoding and verification.

A token sequence is the BPE encoding of a word if and only if every adjacent pair, encoded in
isolation, yields the same two tokens (Berglund and van der Merwe, "Formalizing BPE Tokenization",
2023). Greedy longest matching therefore generates candidate tokens for a whole batch, all adjacent
pairs are verified together, and only words with an invalid pair fall back to iterative merging.
"""

import heapq
import json
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from firstlight.llm.bpe_words import WordSplitter
from firstlight.llm.buffers import (
    to_binary_column,
    iter_bounded_slices,
    flatten_to_bytes,
)

ID_TYPE = np.dtype("<u4")

_NO_MERGE_RANK = np.iinfo(np.int32).max
_SPECULATION_BYTES = 1 << 17

# Lockstep merging takes one iteration per merge in a word, so longer words are merged individually.
_LOCKSTEP_MAX_BYTES = 64

# The cache of encoded words is reset once it reaches this size.
_WORD_CACHE_BYTES = 8 << 20


def read_vocabulary(path: str | Path) -> dict:
    """Load the `Codec` arguments from a byte-level BPE file in the `tokenizers` format."""
    config = json.loads(Path(path).read_text("utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"]
            for t in added_tokens
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    # The format stores visible bytes as is and maps the rest to characters starting at U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    code_point_to_byte = {
        256 + index: byte for index, byte in enumerate(remapped_bytes)
    }
    vocab = model["vocab"]
    specials = {token["content"]: token["id"] for token in added_tokens}
    bytes_by_id = {
        i: t.translate(code_point_to_byte).encode("latin-1")
        for t, i in vocab.items()
        if t not in specials
    }
    bytes_by_id |= {i: text.encode() for text, i in specials.items()}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    tokens = [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 1)]
    return {
        "tokens": tokens,
        "merges": np.array(merges).reshape(-1, 3),
        "specials": specials,
    }


class MergeRules:
    """BPE merge rules (left, right, result), ordered by rank."""

    def __init__(self, rules: np.ndarray, tokens: int) -> None:
        self.left, self.right, self.result = rules.astype(np.int64).T
        self.born = np.full(tokens, -1)
        self.born[self.result] = ranks = np.arange(len(rules))
        max_input_ranks = np.maximum(self.born[self.left], self.born[self.right])
        if (self.born[self.result] != ranks).any() or (max_input_ranks >= ranks).any():
            raise ValueError(
                "each token must come from one merge of tokens that were made before"
            )
        self._pairs = pd.Index(self.left << 32 | self.right)

    @cached_property
    def _ranks(self) -> dict[tuple[int, int], int]:
        pairs = zip(self.left.tolist(), self.right.tolist())
        return {pair: rank for rank, pair in enumerate(pairs)}

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or `_NO_MERGE_RANK` (the low bits of -1) if it has none."""
        return self._pairs.get_indexer(left << 32 | right) & _NO_MERGE_RANK

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check that no merge ranked below `rank_limit` crosses each `left`/`right` boundary.

        Undoes merges in reverse rank order: the more recently merged boundary token is split, and
        the resulting boundary pair must not have a merge that would have been applied first.
        """
        is_compatible, pending = np.ones(len(left), bool), np.arange(len(left))
        while len(pending):
            crosses_boundary = self.rank_of(left, right) < rank_limit
            is_compatible[pending[crosses_boundary]] = False
            latest_rank = np.maximum(self.born[left], self.born[right])
            is_active = ~crosses_boundary & (latest_rank >= 0)
            pending, left, right, latest_rank = (
                a[is_active] for a in (pending, left, right, latest_rank)
            )
            # Merges of equal rank are applied left to right.
            split_right = self.born[right] == latest_rank
            rank_limit = latest_rank + split_right
            left = np.where(split_right, left, self.right[latest_rank])
            right = np.where(split_right, self.left[latest_rank], right)
        return is_compatible

    def attainable(self) -> np.ndarray:
        """Return a mask of the tokens that are reachable by merging their own bytes."""
        is_reachable = np.ones(len(self.born), bool)
        is_valid_merge = self.compatible(self.left, self.right, self.born[self.result])
        while not np.array_equal(is_reachable[self.result], is_valid_merge):
            is_reachable[self.result] = is_valid_merge
            is_valid_merge = (
                is_valid_merge & is_reachable[self.left] & is_reachable[self.right]
            )
        return is_reachable

    def apply(self, symbols: np.ndarray, word_indices: np.ndarray) -> np.ndarray:
        """Apply exact BPE merges to each word, lowest rank first, breaking ties left to right.

        Takes each byte's token ID and word index. Returns the token starting at each byte, or -1.
        """
        merged = np.full(len(symbols), -1)
        word_lengths = np.bincount(word_indices)
        for word_index in np.flatnonzero(word_lengths > _LOCKSTEP_MAX_BYTES):
            current = slice(
                *np.searchsorted(word_indices, [word_index, word_index + 1])
            )
            merged[current] = self._apply_to_one(symbols[current].tolist())
        positions = np.flatnonzero(word_lengths[word_indices] <= _LOCKSTEP_MAX_BYTES)
        merged[positions] = symbols[positions]
        # Priority of merging each token with the next: rank in the high bits, position in the low.
        priorities = np.empty(len(symbols), np.int64)
        stale = np.arange(len(positions))
        while len(positions):
            is_last = np.diff(word_indices[positions], append=-1) != 0
            current = positions[stale]
            following = positions.take(stale + 1, mode="clip")
            ranks = np.where(
                is_last[stale],
                _NO_MERGE_RANK,
                self.rank_of(merged[current], merged[following]),
            )
            priorities[current] = ranks << 32 | current
            token_counts = np.diff(np.flatnonzero(is_last), prepend=-1)
            next_merges = np.minimum.reduceat(
                priorities[positions], np.cumsum(token_counts) - token_counts
            )
            has_merge = next_merges >> 32 < _NO_MERGE_RANK
            ranks, left_positions = np.divmod(next_merges[has_merge], 1 << 32)
            right_indices = np.searchsorted(positions, left_positions) + 1
            merged[left_positions], merged[positions[right_indices]] = (
                self.result[ranks],
                -1,
            )
            is_active = np.repeat(has_merge, token_counts)
            is_active[right_indices] = False
            changed = np.zeros(len(positions), bool)
            changed[right_indices - 1] = changed[right_indices - 2] = True
            positions = positions[is_active]
            stale = np.flatnonzero(changed[is_active])
        return merged

    def _apply_to_one(self, symbols: list[int]) -> list[int]:
        """Merge a single word of any length as `apply` does, in O(n log n) time."""
        ranks, length = self._ranks, len(symbols)
        heap = [
            (ranks[pair], i)
            for i, pair in enumerate(pairwise(symbols))
            if pair in ranks
        ]
        heapq.heapify(heap)
        merged = [*symbols, -1]
        prev_index = list(range(-1, length))
        next_index = list(range(1, length + 1))
        while heap:
            rank, i = heapq.heappop(heap)
            j = next_index[i]
            if ranks.get((merged[i], merged[j])) != rank:
                continue
            merged[i], merged[j] = int(self.result[rank]), -1
            next_index[i], prev_index[next_index[j]] = next_index[j], i
            for left, right in ((prev_index[i], i), (i, next_index[i])):
                if (pair := (merged[left], merged[right])) in ranks:
                    heapq.heappush(heap, (ranks[pair], left))
        return merged[:-1]


class Trie:
    """Prefix tree of token bytes, traversed from every position in a buffer at once."""

    def __init__(self, ids: dict[bytes, int]) -> None:
        prefixes = sorted(
            {token[:end] for token in ids for end in range(1, len(token) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)} | {b"": -1}
        self._edges = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self._tokens = np.array([ids.get(prefix, -1) for prefix in prefixes])

    def longest_matches(
        self, data: np.ndarray, word_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest token at each byte, bounded by `word_ends`, and its end offset."""
        tokens, token_ends = np.empty((2, len(data)), np.int64)
        starts = np.arange(len(data))
        nodes = np.full(len(data), -1)
        length = 0
        while len(starts):
            nodes = self._edges.get_indexer(nodes * 256 + data[starts + length])
            length += 1
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            node_tokens = self._tokens[nodes]
            match_starts = starts[node_tokens >= 0]
            tokens[match_starts], token_ends[match_starts] = (
                node_tokens[node_tokens >= 0],
                match_starts + length,
            )
            in_bounds = starts + length < word_ends[starts]
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        return tokens, token_ends


class Codec:
    """Converts between Arrow text columns and token IDs packed as `ID_TYPE`."""

    def __init__(
        self, tokens: list[bytes], merges: np.ndarray, specials: dict[str, int]
    ) -> None:
        self._merges = MergeRules(merges, len(tokens))
        byte_to_id = {token[0]: i for i, token in enumerate(tokens) if len(token) == 1}
        if len(byte_to_id) < 256:
            raise ValueError("every byte must be a token")
        self._byte_ids = np.array([byte_to_id[byte] for byte in range(256)])
        candidate_ids = np.concatenate([self._byte_ids, self._merges.result])
        reachable_ids = candidate_ids[self._merges.attainable()[candidate_ids]]
        self._trie = Trie({tokens[i]: i for i in reachable_ids.tolist()})
        self._spellings = pa.array(tokens, pa.large_binary())
        self._splitter = WordSplitter([text.encode() for text in specials])
        self._specials = self._known = pa.record_batch(
            {
                "word": pa.array(list(specials), pa.large_binary()),
                "ids": pack_token_ids(
                    np.array(list(specials.values())), np.arange(len(specials) + 1)
                ),
            }
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts as packed token IDs, running BPE only on distinct uncached words."""
        data, offsets = flatten_to_bytes(texts)
        word_boundaries = self._splitter.cuts(data, offsets)
        cache = (
            self._known if self._known.nbytes < _WORD_CACHE_BYTES else self._specials
        )
        words = to_binary_column(data, word_boundaries).dictionary_encode()
        cache_indices = _lookup_or_append_words(cache["word"], words.dictionary)
        new_words = words.dictionary.filter(cache_indices >= len(cache))
        new_entries = (
            pa.record_batch(
                {"word": new_words[chunk], "ids": self._encode_words(new_words[chunk])}
            )
            for chunk in iter_bounded_slices(
                flatten_to_bytes(new_words)[1], _SPECULATION_BYTES
            )
        )
        self._known = pa.concat_batches([cache, *new_entries])
        packed_ids, word_offsets = flatten_to_bytes(
            self._known["ids"].take(cache_indices).take(words.indices)
        )
        return to_binary_column(
            packed_ids, word_offsets[np.searchsorted(word_boundaries, offsets)]
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode packed token IDs. Invalid UTF-8 becomes U+FFFD; out-of-vocabulary IDs raise."""
        data, offsets = flatten_to_bytes(packed_ids)
        token_bytes, token_offsets = flatten_to_bytes(
            self._spellings.take(data.view(ID_TYPE))
        )
        texts = to_binary_column(
            token_bytes, token_offsets[offsets // ID_TYPE.itemsize]
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )

    def speculate(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each word's greedy token IDs and a mask of the words that fail verification."""
        data, offsets, word_indices = _flatten_words(words)
        word_ends = offsets[1:][word_indices]
        tokens, token_ends = self._trie.longest_matches(data, word_ends)
        # Follow matches from each word's start. Pointer doubling limits iterations on long words.
        jumps = np.append(
            np.where(token_ends < word_ends, token_ends, len(data)), len(data)
        )
        is_start = np.zeros(len(jumps), bool)
        is_start[offsets] = True
        while not is_start[targets := jumps[is_start]].all():
            is_start[targets], jumps = True, jumps[jumps]
        starts = np.flatnonzero(is_start[:-1])
        tokens = tokens[starts]
        word_indices = word_indices[starts]
        pair_starts = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        is_compatible = self._merges.compatible(
            tokens[pair_starts],
            tokens[pair_starts + 1],
            np.full(len(pair_starts), _NO_MERGE_RANK),
        )
        failed = (
            np.bincount(word_indices[pair_starts[~is_compatible]], minlength=len(words))
            > 0
        )
        return pack_token_ids(tokens, np.searchsorted(starts, offsets)), failed

    def _encode_words(self, words: pa.Array) -> pa.Array:
        greedy_ids, failed = self.speculate(words)
        data, offsets, word_indices = _flatten_words(words.filter(failed))
        merged = self._merges.apply(self._byte_ids[data], word_indices)
        starts = np.flatnonzero(merged >= 0)
        exact_ids = pack_token_ids(merged[starts], np.searchsorted(starts, offsets))
        return pc.replace_with_mask(greedy_ids, pa.array(failed), exact_ids)


def _lookup_or_append_words(cached_words: pa.Array, words: pa.Array) -> np.ndarray:
    """Return the cache index of each of the distinct `words`, assuming misses are appended."""
    # Build the hash table from the batch's words, since the cache is many times larger.
    batch_indices = pc.index_in(cached_words, words).fill_null(-1).to_numpy()
    cache_indices = np.full(len(words), -1)
    hits = np.flatnonzero(batch_indices >= 0)
    cache_indices[batch_indices[hits]] = hits
    cache_indices[cache_indices < 0] = len(cached_words) + np.arange(
        len(words) - len(hits)
    )
    return cache_indices


def _flatten_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bytes and offsets of `words`, plus the word index of each byte."""
    data, offsets = flatten_to_bytes(words)
    return data, offsets, np.repeat(np.arange(len(words)), np.diff(offsets))


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack `ids` into a binary column, split at `offsets`."""
    return to_binary_column(
        ids.astype(ID_TYPE).view(np.uint8), offsets * ID_TYPE.itemsize
    )
