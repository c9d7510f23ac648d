"""Score documents by the cross-entropy difference between a target and a background model.

Moore and Lewis, "Intelligent Selection of Language Model Training Data", 2010. Both models are
n-gram models with Dirichlet smoothing: each order uses the next lower order as its prior, down to
the unigram frequencies of the whole corpus.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wakeline.llm.arrays import GOLDEN_RATIO_64, mix64, bounds_to_segment_ids
from wakeline.llm.blocks import Blocks, Features, read_totals
from wakeline.llm.corpus import stored, select_texts
from wakeline.llm.words import Words

_SCORES_SCHEMA = (
    "doc_id BIGINT, n_tokens BIGINT, target_loss DOUBLE, background_loss DOUBLE"
)
_UNKNOWN, _BOUNDARY, _ANY_TOKEN = mix64(np.arange(1, 4, dtype=np.uint64))


@dataclass(frozen=True)
class NgramSettings:
    """Settings shared by the target and background models.

    The vocabulary contains the words and punctuation runs found in at least
    ``min_target_documents`` target documents; all others map to a single unknown token.
    ``prior_strength`` is the pseudo-count given to the lower-order prior.
    """

    order: int = 2
    min_target_documents: int = 2
    prior_strength: float = 1000.0


def cross_entropy_difference(
    docs: DataFrame, target_ids: DataFrame, settings: NgramSettings = NgramSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` per row.

    The target model is trained on documents whose ``doc_id`` is in ``target_ids``, and the
    background model on all documents. Both use the same order, smoothing and vocabulary, and the
    background counts are scaled down to the target size. N-grams are not pruned. Scoring is
    leave-one-out, so a document's own counts do not bias its score.

    Losses are in bits per token and the score is their difference; lower means closer to the
    target. End of text counts as a token, so a null or empty text has one token. Duplicate rows are
    each counted and scored. Null ids are never in the target set. If there are no target documents,
    every score is 0.
    """

    def count_words(block: pa.Table, targets: pa.Table) -> list[np.ndarray]:
        words = _extract_word_features(block)[0]
        in_target = _is_target(block, targets)[words.docs]
        return [words.keys, words.count(in_target & words.first_in_doc())]

    def count_ngrams(
        block: pa.Table, targets: pa.Table, words: pa.Table
    ) -> list[np.ndarray]:
        return _Ngrams(block, targets, words, settings).counts()

    def score_block(
        block: pa.Table, targets: pa.Table, words: pa.Table, totals: pa.Table
    ) -> pa.Table:
        losses = _Ngrams(block, targets, words, settings).losses(totals)
        return pa.table({"doc_id": block["doc_id"], **losses})

    blocks = Blocks(select_texts(docs))
    targets = (
        target_ids.selectExpr("CAST(doc_id AS BIGINT) AS doc_id").dropna().distinct()
    )
    word_totals = stored(blocks.totals(count_words, targets))
    ngram_totals = blocks.totals(count_ngrams, targets, word_totals)
    losses = blocks.apply(
        score_block, _SCORES_SCHEMA, targets, word_totals, ngram_totals
    )
    return losses.selectExpr("*", "target_loss - background_loss AS score")


def _extract_word_features(block: pa.Table) -> tuple[Features, np.ndarray]:
    words = Words.of(block, punctuation=True)
    return Features(words.hashes, bounds_to_segment_ids(words.bounds)), words.bounds


def _is_target(block: pa.Table, targets: pa.Table) -> np.ndarray:
    return pc.is_in(block["doc_id"], targets["doc_id"].combine_chunks()).to_numpy()


class _Ngrams:
    """The n-grams of every order that end at each token of a block.

    Each text is treated as a circular sequence ending in a boundary token. Every n-gram is then the
    context of exactly one token, so the counts of one order are the denominators of the next.
    """

    def __init__(
        self,
        block: pa.Table,
        targets: pa.Table,
        word_totals: pa.Table,
        settings: NgramSettings,
    ):
        words, bounds = _extract_word_features(block)
        in_vocabulary = read_totals(word_totals, 1)[0] >= settings.min_target_documents
        tokens = np.where(in_vocabulary, words.keys, _UNKNOWN)[words.index]
        tokens = np.insert(tokens, bounds[1:], _BOUNDARY)

        self.strength = settings.prior_strength
        self.bounds = bounds + np.arange(len(bounds))
        self.docs = bounds_to_segment_ids(self.bounds)
        self.in_target = _is_target(block, targets)[self.docs]
        self.previous = np.arange(len(tokens)) - 1
        self.previous[self.bounds[:-1]] = self.bounds[1:] - 1

        self.orders = [Features(tokens, self.docs)]
        hashes = tokens
        for _ in range(1, settings.order):
            hashes = mix64(hashes[self.previous] * np.uint64(GOLDEN_RATIO_64) + tokens)
            self.orders.append(Features(hashes, self.docs))
        self.keys = np.concatenate(
            [[_ANY_TOKEN], *(ngrams.keys for ngrams in self.orders)]
        )
        self.rising = np.argsort(self.keys, kind="stable")

    def counts(self) -> list[np.ndarray]:
        columns = [self.keys]
        for selection in (self.in_target, slice(None)):
            counts_by_order = [ngrams.count(selection) for ngrams in self.orders]
            columns.append(
                np.concatenate([[counts_by_order[0].sum()], *counts_by_order])
            )
        return [column[self.rising] for column in columns]

    def losses(self, ngram_totals: pa.Table) -> dict[str, np.ndarray]:
        totals = np.empty((2, len(self.keys)), np.int64)
        totals[:, self.rising] = read_totals(ngram_totals, 2)
        target, background = totals
        scale = target[0] / background[0]
        return {
            "n_tokens": np.diff(self.bounds),
            "target_loss": self._loss(target, self.in_target, 1.0, background),
            "background_loss": self._loss(background, True, scale, background),
        }

    def _loss(
        self,
        totals: np.ndarray,
        in_training: np.ndarray | bool,
        scale: float,
        corpus_totals: np.ndarray,
    ) -> np.ndarray:
        """Return each document's bits per token; ``in_training`` marks tokens in ``totals``."""
        lengths = np.diff(self.bounds)
        probs = corpus_totals[1 + self.orders[0].index] / corpus_totals[0]
        context_counts = totals[0] - lengths[self.docs] * in_training
        offset = 1
        for ngrams in self.orders:
            counts = totals[offset + ngrams.index] - ngrams.count_in_doc() * in_training
            probs = (scale * counts + self.strength * probs) / (
                scale * context_counts + self.strength
            )
            context_counts = counts[self.previous]
            offset = offset + len(ngrams.keys)
        return -np.add.reduceat(np.log2(probs), self.bounds[:-1]) / lengths
