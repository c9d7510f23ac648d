"""Pack documents into training sequences, splitting only those that exceed the sequence length.

The whole corpus is treated as one best-fit decreasing bin packing problem. Spark counts the pieces
of each length, a plan of bounded size is built from those counts, and each piece's position is
looked up in the plan by rank. The result does not depend on how the input is partitioned.
"""

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.best_fit import Run, plan_best_fit
from wakeline.llm.corpus import stored
from wakeline.llm.expressions import literal_integers
from wakeline.llm.tokenization import tokenize_into_pieces

_PIECE_KEY_COLUMNS = ("doc_id", "piece", "ids_crc32")


def pack_documents(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 4096, end_id: int = 1
) -> DataFrame:
    """Return ``tokenize_into_pieces`` rows with ``ids_crc32``, ``sequence_id`` and ``offset``.

    A sequence has at most ``max_tokens`` tokens, and its pieces are contiguous from offset 0. Every
    row is packed, including duplicates and rows with a null id. Pieces of equal length are ordered
    by their ids, so the output is deterministic.
    """
    pieces = tokenize_into_pieces(docs, tokenizer_file, max_tokens, end_id)
    pieces = stored(pieces.withColumn("ids_crc32", F.crc32("token_ids")))
    length_counts = dict(pieces.groupBy("length").count().collect())
    runs = np.array(plan_best_fit(length_counts, max_tokens), np.int64).reshape(
        -1, len(Run._fields)
    )
    plan = docs.sparkSession.sparkContext.broadcast(runs)

    @F.arrow_udf("sequence_id BIGINT, offset BIGINT")
    def lookup_position(ranks: pa.Array) -> pa.Array:
        ranks = ranks.to_numpy()
        run = Run(*plan.value[np.searchsorted(plan.value[:, 0], ranks, "right") - 1].T)
        bin_index, slot = np.divmod(ranks - run.first_rank, run.per_bin)
        fields = {
            "sequence_id": run.first_bin + bin_index,
            "offset": run.offset + slot * run.length,
        }
        return pa.record_batch(fields).to_struct_array()

    packed = _with_rank(pieces, length_counts, max_tokens).withColumn(
        "place", lookup_position("rank")
    )
    return packed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "place.*", "token_ids"
    )


def _with_rank(
    pieces: DataFrame, length_counts: dict[int, int], max_tokens: int
) -> DataFrame:
    """Add a zero-based ``rank``, ordered by descending piece length.

    The n pieces of each length are salted into O(sqrt(n)) groups. This keeps the partitions of both
    windows small, even when the length distribution is heavily skewed.
    """
    histogram = [length_counts.get(length, 0) for length in range(max_tokens + 1)]
    total, length = sum(histogram), F.col("length")
    n_longer = literal_integers(
        total - running_count for running_count in accumulate(histogram)
    )[length]
    n_salts = literal_integers(1 + math.isqrt(count) // 4 for count in histogram)[
        length
    ]

    salted = pieces.withColumn("salt", F.pmod(F.hash(*_PIECE_KEY_COLUMNS), n_salts))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    group_sizes = salted.groupBy("length", "salt").count()
    first_ranks = group_sizes.select(
        "length", "salt", (n_longer + running_count - F.col("count")).alias("first")
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy(*_PIECE_KEY_COLUMNS)
    )
    return salted.join(first_ranks, ["length", "salt"]).withColumn(
        "rank", F.col("first") + row_number - 1
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return ``sequence_id``, ``n_tokens``, ordered ``pieces`` and ``token_ids`` per sequence."""
    pieces_sql = "sort_array(collect_list(struct(offset, length, doc_id, piece, token_ids))) AS held"
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), F.expr(pieces_sql)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.transform("held", lambda piece: piece.dropFields("token_ids")).alias(
            "pieces"
        ),
        F.expr(
            "aggregate(held.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids"
        ),
    )
