"""Tokenize documents and split their token ids into pieces of bounded length."""

import os
from array import array
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from wakeline.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    bounds_to_segment_ids,
    concat_ranges,
    iter_text_chunks,
)
from wakeline.llm.corpus import spread, select_texts

_CHUNK_BYTES = 5 << 20
_MAX_CACHE_BYTES = 32 << 20
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_PIECES_SCHEMA = (
    "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, token_ids BINARY"
)
_PROBE_TEXT = " It's  12,5\tmal\r\n\nschöner: x ' s\x0b(y)\x0c z "

# Latin letters, which never combine under Unicode normalization, and the most common punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x7F), *range(0xC0, 0x100)])))
_PUNCTUATION_MARKS = ".,"
_SIMPLE_WORD_PATTERN = f"^[{_LETTERS}]+[{_PUNCTUATION_MARKS}]?$"


class _CachingEncoder:
    """A tokenizer wrapper that caches token ids per word if the tokenizer ignores whitespace.

    ``cache`` stores the first words seen, which tend to be the most frequent, and their token ids.
    """

    def __init__(self, tokenizer_json: str, cache: dict[str, pa.Array]):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = cache
        cache.setdefault("words", pa.array([], pa.string()))
        cache.setdefault("ids", pa.array([], _TOKEN_IDS_TYPE))

    @cached_property
    def _ignores_space(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        full_text_ids, per_word_ids = (
            self._plainly(pa.array(texts))
            for texts in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        has_whitespace_token = any(
            token.content.split() != [token.content] for token in added_tokens
        )
        return (
            full_text_ids.flatten() == per_word_ids.flatten()
            and not has_whitespace_token
        )

    @cached_property
    def _spelling(self) -> dict[int, str] | None:
        """A character map equivalent to normalization and pre-tokenization, or None if unsupported."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is None or pre_tokenizer is None:
            return None
        char_map = {}
        for letter in _LETTERS:
            parts = pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(letter))
            char_map[ord(letter)] = "".join(text for text, _ in parts)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = pa.array(
            [*_LETTERS, _LETTERS, _LETTERS[::-1], "Word.", "word,", *added_tokens]
        )
        probes = probes.filter(pc.match_substring_regex(probes, _SIMPLE_WORD_PATTERN))
        return (
            char_map
            if self._by_model(probes, char_map) == self._plainly(probes)
            else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        if not self._ignores_space:
            ids = self._plainly(texts)
            return ids.flatten().to_numpy(), lengths_to_bounds(ids.value_lengths())
        words_by_text = pc.ascii_split_whitespace(texts)
        words = words_by_text.flatten().dictionary_encode()
        ids = self._of_words(words.dictionary).take(words.indices)
        bounds = lengths_to_bounds(ids.value_lengths())[
            lengths_to_bounds(words_by_text.value_lengths())
        ]
        return ids.flatten().to_numpy(), bounds

    def _of_words(self, words: pa.Array) -> pa.Array:
        word_indices = pc.index_in(self._memory["words"], words)
        hit_indices = word_indices.drop_null().to_numpy()
        is_miss = np.ones(len(words), bool)
        is_miss[hit_indices] = False
        new_entries = {"words": words.filter(is_miss)}
        new_entries["ids"] = self._of_new_words(new_entries["words"])
        ids = pa.concat_arrays(
            [self._memory["ids"].filter(word_indices.is_valid()), new_entries["ids"]]
        )
        if sum(cached.nbytes for cached in self._memory.values()) < _MAX_CACHE_BYTES:
            self._memory.update(
                {
                    key: pa.concat_arrays([self._memory[key], new_entries[key]])
                    for key in new_entries
                }
            )
        return ids.take(
            np.argsort(np.concatenate([hit_indices, np.flatnonzero(is_miss)]))
        )

    def _of_new_words(self, words: pa.Array) -> pa.Array:
        """Encode uncached words, passing simple words directly to the model for a 3x speedup."""
        if self._spelling is None:
            return self._plainly(words)
        is_simple = pc.match_substring_regex(words, _SIMPLE_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        fast_path_ids = self._by_model(words.filter(is_simple), self._spelling)
        ids = pa.concat_arrays([fast_path_ids, self._plainly(words.filter(~is_simple))])
        return ids.take(
            np.where(
                is_simple,
                is_simple.cumsum(),
                len(fast_path_ids) + (~is_simple).cumsum(),
            )
            - 1
        )

    def _by_model(self, words: pa.Array, char_map: dict[int, str]) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        ids = array("I")
        offsets = array("i", [0])
        punctuation_tokens = {mark: tokenize(mark) for mark in _PUNCTUATION_MARKS}
        for word in words.to_numpy(zero_copy_only=False):
            tokens = tokenize(
                word.rstrip(_PUNCTUATION_MARKS).translate(char_map)
            ) + punctuation_tokens.get(word[-1], [])
            ids.extend([token.id for token in tokens])
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))

    def _plainly(self, texts: pa.Array) -> pa.Array:
        id_chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for chunk in iter_text_chunks(pa.record_batch({"text": texts})):
            chunk_texts = chunk["text"].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                chunk_texts, add_special_tokens=False
            )
            id_chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(id_chunks)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the ids into pieces of ``max_tokens``.

    Each output row has ``doc_id``, the ``piece`` index, its ``start`` token offset in the document,
    ``length`` and ``token_ids`` as little-endian unsigned 32-bit integers. A document's last piece
    may be shorter. Null or empty text yields one piece containing only ``eos_id``.

    ``tokenizer_file``, in the ``tokenizers`` package format, is read on the driver and broadcast,
    so executors do not need a local copy.
    """
    # Workers reuse broadcast values across tasks, so the word cache persists between tasks too.
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_state = docs.sparkSession.sparkContext.broadcast((tokenizer_json, {}))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Each task has one core, but by default the tokenizer starts a thread per core on the host.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = _CachingEncoder(*broadcast_state.value)
        for chunk in (
            chunk
            for batch in batches
            for chunk in iter_text_chunks(batch, _CHUNK_BYTES)
        ):
            ids, bounds = encoder.encode(chunk["text"])
            ids = np.insert(ids, bounds[1:], eos_id).astype("<u4", copy=False)
            bounds = bounds + np.arange(len(bounds))
            piece_counts = -(-np.diff(bounds) // max_tokens)
            rows = bounds_to_segment_ids(lengths_to_bounds(piece_counts))
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            piece_bounds = np.append(
                bounds[rows] + piece_indices * max_tokens, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(rows),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * max_tokens,
                    "length": np.diff(piece_bounds),
                    "token_ids": to_binary_array(ids, piece_bounds),
                }
            )

    texts = spread(select_texts(docs)).selectExpr(
        "doc_id", "make_valid_utf8(text) AS text"
    )
    return texts.mapInArrow(tokenize_partition, _PIECES_SCHEMA)
