"""Classify quality by weak supervision: rules vote or abstain, and a label model weights the votes.

All per-document processing uses built-in Spark functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.evaluation import with_pushdown_barrier
from wakeline.llm.corpus import spread, stored, select_texts
from wakeline.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel

_NGRAM_SIZE = 5
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_CLOSING_PUNCTUATION_PATTERN = r"""["')\p{Pf}]?+"""
_PROSE_WORD_PATTERN = (
    r"""["'(\p{Pi}]?+\p{L}[\p{Ll}\p{Lo}\p{M}'’-]*+"""
    + _CLOSING_PUNCTUATION_PATTERN
    + r"[.,;:!?]?+(?!\S)"
)
_NON_PROSE_WORD_PATTERN = rf"(?<!\S)(?!{_PROSE_WORD_PATTERN})\S"
_TERMINAL_PUNCTUATION_PATTERN = (
    r"[\p{L}\p{N}][.!?。]" + _CLOSING_PUNCTUATION_PATTERN + r"\s*\z"
)
_NGRAM_PATTERN = rf"\G(?=({' '.join(['[^ ]+'] * _NGRAM_SIZE)}))[^ ]+ "


@dataclass(frozen=True)
class LabelingRule:
    """Two SQL predicates on the signals. ``bad`` takes precedence; abstains if neither matches."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


# The absence of one defect is weak evidence, so only rules that detect prose ever vote good.
LABELING_RULES = (
    LabelingRule(
        "odd_words", "n_odd_words >= 0.3 * n_words", "n_odd_words < 0.1 * n_words"
    ),
    LabelingRule(
        "sentences", "n_words >= 60 * n_sentences", "n_words < 30 * n_sentences"
    ),
    LabelingRule(
        "line_ends",
        "n_finished_lines <= 0.3 * n_lines",
        "n_finished_lines > 0.8 * n_lines",
    ),
    LabelingRule("length", "n_words < 10"),
    LabelingRule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    LabelingRule("symbols", "n_symbols > 0.1 * n_words"),
    LabelingRule("capitals", "n_shouted_lines > 0.3 * n_lines"),
    LabelingRule("duplicate_lines", "n_dup_lines > 0.3 * n_lines"),
    LabelingRule("repeats", "n_repeat_words > 0.2 * n_words"),
    LabelingRule("vocabulary", "n_distinct_words < 2 * sqrt(n_words)"),
)


def compute_quality_signals(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and full-text counts for each row; all counts are 0 for null or empty text.

    Words are delimited by ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts
    duplicates of an earlier line, and ``n_repeat_words`` counts words covered by a repeated 5-gram.
    ``n_odd_words`` counts words whose spelling or punctuation does not look like prose, and
    ``n_shouted_lines`` counts lines with uppercase but no lowercase letters.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN))
    tokenized = (
        spread(select_texts(docs))
        .withColumn(
            "words",
            with_pushdown_barrier(
                F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0)
            ),
        )
        .withColumn("lines", with_pushdown_barrier(lines))
        .withColumn("spaced", with_pushdown_barrier(F.concat_ws(" ", "words")))
        .withColumn(
            "windows",
            with_pushdown_barrier(
                F.regexp_extract_all("spaced", F.lit(_NGRAM_PATTERN), 1)
            ),
        )
    )
    n_terminated_lines = F.size(
        F.filter(
            "lines",
            lambda line: F.right(line, F.lit(8)).rlike(_TERMINAL_PUNCTUATION_PATTERN),
        )
    )
    uppercase_lines = F.filter(
        "lines", lambda line: ~line.rlike(r"\p{Ll}") & line.rlike(r"\p{Lu}")
    )
    n_inline_periods = F.expr(
        "octet_length(text) - octet_length(replace(text, '. ', '.'))"
    )
    signals = {
        "n_words": F.size("words"),
        "word_chars": F.expr("length(spaced) - greatest(size(words) - 1, 0)"),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(),
        "n_lines": F.size("lines"),
        "n_finished_lines": n_terminated_lines,
        "n_shouted_lines": F.size(uppercase_lines),
        "n_sentences": n_terminated_lines + n_inline_periods,
        "n_odd_words": F.regexp_count("text", F.lit(_NON_PROSE_WORD_PATTERN)),
        "n_distinct_words": F.size(F.array_distinct("words")),
    }
    return tokenized.select(
        "doc_id", *(count.cast("long").alias(name) for name, count in signals.items())
    )


def _count_repeated_words() -> Column:
    """Count the words covered by repeated n-grams in the ``windows`` column.

    Sorting makes equal n-grams adjacent. Most texts have no repeated n-grams and skip the sort.
    ``transform(array(x), name -> ...)[0]`` evaluates ``x`` only once.
    """
    width = _NGRAM_SIZE
    sorted_ngrams_sql = "sort_array(transform(windows, (key, at) -> struct(key, at)))"
    repeat_offsets_sql = f"""transform(array({sorted_ngrams_sql}), ordered -> sort_array(filter(ordered, (one, i) ->
        one.key = get(ordered, i - 1).key OR one.key = get(ordered, i + 1).key).at))"""
    word_count_sql = f"""transform({repeat_offsets_sql}, found -> aggregate(
        transform(found, (at, i) -> least({width}, get(found, i + 1) - at)), 0, (a, b) -> a + b))"""
    return F.expr(
        f"IF(size(array_distinct(windows)) = size(windows), 0, {word_count_sql}[0])"
    )


def classify_quality(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = LABELING_RULES,
    min_probability: float = 0.5,
) -> tuple[DataFrame, LabelModel]:
    """Return each row's signals, ``votes``, ``p_good`` and ``is_good``, plus the fitted model.

    The model is fitted to the votes of all documents, without labels. A document can fail some
    rules and still be classified as good if more reliable rules vote in its favor. Null and empty
    texts are treated as having no words. Each row is classified individually regardless of its id,
    and every duplicate row counts toward the fit.
    """
    votes = F.array(*(rule.vote() for rule in rules))
    with_votes = stored(compute_quality_signals(docs)).withColumn("votes", votes)
    model = LabelModel.fit(with_votes, len(rules))
    scored = with_votes.withColumn("p_good", model.probability(F.col("votes")))
    return scored.withColumn("is_good", F.col("p_good") >= min_probability), model
