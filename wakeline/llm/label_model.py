"""Estimate the accuracy of labelling rules from their agreement, without ground-truth labels.

Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates Using the EM Algorithm",
1979, with abstention as a third vote value.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAD, ABSTAIN, GOOD = VOTES = (-1, 0, 1)

# Covers all 531,441 possible vote combinations of twelve rules.
MAX_VOTE_PATTERNS = 3**12

_MAX_STEPS = 200
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each rule's class-conditional vote probabilities."""

    good_share: float
    on_good: list[dict[int, float]]
    on_bad: list[dict[int, float]]

    @classmethod
    def fit(
        cls, votes_df: DataFrame, n_rules: int, prior_weight: float = 0.02
    ) -> "LabelModel":
        """Fit the model to the array column ``votes`` using expectation-maximization (EM).

        Documents with the same votes have the same posterior, so Spark counts each vote pattern
        once and EM iterates on those counts, initialized from a soft majority vote. The prior's
        pseudocount is ``prior_weight`` times the document count, with a minimum of one. This keeps
        the classes from converging to an unrelated split when low-quality documents are rare.
        """
        patterns = sorted(votes_df.groupBy("votes").count().take(MAX_VOTE_PATTERNS + 1))
        if len(patterns) > MAX_VOTE_PATTERNS:
            raise ValueError(
                f"the rules vote in over {MAX_VOTE_PATTERNS} ways; use fewer rules"
            )
        pseudocount = max(1.0, prior_weight * sum(count for _, count in patterns))
        observed_votes = [
            {votes[rule] for votes, _ in patterns} for rule in range(n_rules)
        ]

        def run_m_step(
            label: int, weights: Iterable[float]
        ) -> tuple[float, list[dict[int, float]]]:
            total, counts = pseudocount, [
                _prior_vote_counts(label, observed, pseudocount)
                for observed in observed_votes
            ]
            for (votes, count), weight in zip(patterns, weights, strict=True):
                total += count * weight
                for rule_counts, vote in zip(counts, votes, strict=True):
                    rule_counts[vote] += count * weight
            return total, [
                {vote: rule_counts[vote] / total for vote in VOTES}
                for rule_counts in counts
            ]

        posteriors = [_logistic(sum(votes)) for votes, _ in patterns]
        for _ in range(_MAX_STEPS):
            good_total, on_good = run_m_step(GOOD, posteriors)
            bad_total, on_bad = run_m_step(
                BAD, (1 - posterior for posterior in posteriors)
            )
            model = cls(good_total / (good_total + bad_total), on_good, on_bad)
            prev_posteriors, posteriors = posteriors, [
                model._posterior(votes) for votes, _ in patterns
            ]
            if math.dist(prev_posteriors, posteriors) < _TOLERANCE:
                break
        return model

    def accuracies(self) -> list[float | None]:
        """Return each rule's estimated accuracy when it votes, or None if it always abstained."""
        rule_accuracies = []
        for on_good, on_bad in zip(self.on_good, self.on_bad, strict=True):
            p_correct = (
                self.good_share * on_good[GOOD] + (1 - self.good_share) * on_bad[BAD]
            )
            p_incorrect = (
                self.good_share * on_good[BAD] + (1 - self.good_share) * on_bad[GOOD]
            )
            rule_accuracies.append(
                p_correct / (p_correct + p_incorrect) if p_correct else None
            )
        return rule_accuracies

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document with these votes is good."""
        log_odds = F.lit(self._prior_odds())
        for rule in range(len(self.on_good)):
            log_odds += F.lit([self._evidence(rule, vote) for vote in VOTES])[
                votes[rule] - BAD
            ]
        return 1 / (1 + F.exp(-log_odds))

    def _posterior(self, votes: Sequence[int]) -> float:
        log_likelihood_ratio = sum(
            self._evidence(rule, vote) for rule, vote in enumerate(votes)
        )
        return _logistic(self._prior_odds() + log_likelihood_ratio)

    def _prior_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _evidence(self, rule: int, vote: int) -> float:
        p_given_good = self.on_good[rule][vote]
        p_given_bad = self.on_bad[rule][vote]
        return math.log(p_given_good / p_given_bad) if p_given_good else 0.0


def _prior_vote_counts(
    label: int, observed_votes: set[int], pseudocount: float
) -> dict[int, float]:
    """Return prior counts for an 80% accurate rule, treating unobserved votes as abstentions."""
    vote_probs = {label: 0.6, -label: 0.15}
    counts = {
        vote: prob * pseudocount * (vote in observed_votes)
        for vote, prob in vote_probs.items()
    }
    return counts | {ABSTAIN: pseudocount - sum(counts.values())}


def _logistic(log_odds: float) -> float:
    return 0.5 + 0.5 * math.tanh(log_odds / 2)
