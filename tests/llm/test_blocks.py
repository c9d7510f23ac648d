"""Tests for counting hashed features within a block and serializing the counts."""

import numpy as np

from wakeline.llm.blocks import Features, pack_columns, unpack_columns


def test_hashes_differing_only_in_low_bits_are_counted_separately():
    hashes = np.array([9, 1 << 63, 8, 9, 8, 9], np.uint64)
    features = Features(hashes, docs=np.array([0, 0, 0, 0, 1, 1]))
    assert features.keys.tolist() == [8, 9, 1 << 63]
    assert features.count().tolist() == [2, 3, 1]
    assert features.count(features.first_in_doc()).tolist() == [2, 2, 1]
    assert features.count_in_doc().tolist() == [2, 1, 1, 2, 1, 1]


def test_pack_unpack_round_trips_columns_and_bounds():
    columns = np.array([[0, -1, 1 << 62, 7], [1, 1, 300, 1]])
    bounds = np.array([0, 1, 4])
    unpacked, unpacked_bounds = unpack_columns(pack_columns(list(columns), bounds))
    assert (unpacked.tolist(), unpacked_bounds.tolist()) == (
        columns.tolist(),
        bounds.tolist(),
    )
