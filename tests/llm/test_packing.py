"""Test packing against sequential best-fit decreasing, and token IDs against the tokenizer."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.made_up import EDGE_CASE_ROWS, documents, generate_text
from tests.support.compare import row_multiset
from wakeline.llm.best_fit import plan_best_fit
from wakeline.llm.jobs import get_default_tokenizer_path, pack_sequences
from wakeline.llm.packing import assemble_sequences, pack_documents

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


def reference_sequence_lengths(lengths, capacity):
    bin_sizes = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            i for i, size in enumerate(bin_sizes) if size + length <= capacity
        ]
        if candidate_bins:
            bin_sizes[max(candidate_bins, key=bin_sizes.__getitem__)] += length
        else:
            bin_sizes.append(length)
    return sorted(bin_sizes)


def contiguous_sequence_lengths(placements):
    """Return sorted sequence lengths from (sequence_id, offset, length), asserting contiguity."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return sorted(sequence_lengths.values())


def reference_pieces(rows, tokenizer_path, max_tokens):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), max_tokens)):
            piece = ids[start : start + max_tokens]
            yield doc_id, piece_index, start, len(piece), zlib.crc32(piece)


def assert_packed(packed_df, expected_pieces, capacity):
    rows = packed_df.select(*PIECE_COLUMNS, "sequence_id", "offset").collect()
    assert Counter(row[:5] for row in rows) == Counter(expected_pieces)
    lengths = contiguous_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert lengths == reference_sequence_lengths([row.length for row in rows], capacity)


@pytest.mark.parametrize("capacity", [1, 7, 16, 100])
def test_plan_matches_sequential_best_fit_decreasing(capacity):
    rng = random.Random(capacity)
    for n_pieces in range(120):
        lengths = [rng.randint(1, rng.randint(1, capacity)) for _ in range(n_pieces)]
        runs = plan_best_fit(Counter(lengths), capacity)
        ends = [*(run.first_rank for run in runs), n_pieces][1:]
        placements = [
            (first_bin + n // per_bin, offset + n % per_bin * length, length)
            for (first_rank, first_bin, per_bin, offset, length), end in zip(
                runs, ends, strict=True
            )
            for n in range(end - first_rank)
        ]
        assert contiguous_sequence_lengths(placements) == reference_sequence_lengths(
            lengths, capacity
        )


def test_plan_stays_small_for_trillions_of_pieces():
    counts = {length: 10**12 // length for length in range(1, 4097)}
    assert len(plan_best_fit(counts, 4096)) < 20_000


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packs_edge_cases_and_equal_length_documents(spark, name):
    tokenizer_path = str(Path(get_default_tokenizer_path()).with_name(name))
    rows = [(n, generate_text(n % 40, 3 * (n % 40))) for n in range(120)] + [
        (200, "one text")
    ] * 90
    rows += [
        (300, "It 's ΟΔΟΣ İ e ́ a<|endoftext|>b <|endof text|>\x1c\x85x"),
        *EDGE_CASE_ROWS,
    ]
    packed_df = pack_documents(documents(spark, rows), tokenizer_path, max_tokens=128)
    assert_packed(packed_df, reference_pieces(rows, tokenizer_path, 128), 128)

    actual = Counter()
    for _, n_tokens, pieces, token_bytes in assemble_sequences(packed_df).collect():
        assert len(token_bytes) == 4 * n_tokens
        for offset, length, doc_id, piece in pieces:
            actual[
                doc_id,
                piece,
                zlib.crc32(token_bytes[4 * offset : 4 * (offset + length)]),
            ] += 1
    assert actual == row_multiset(packed_df, "doc_id", "piece", "ids_crc32")


def test_handles_empty_input(spark):
    assert assemble_sequences(
        pack_documents(documents(spark, []), get_default_tokenizer_path())
    ).isEmpty()


def test_packs_sample_documents(spark, sample_dir, sample_texts):
    expected_pieces = reference_pieces(sample_texts, get_default_tokenizer_path(), 4096)
    assert_packed(pack_sequences(spark, sample_dir), expected_pieces, 4096)
