"""Documents made up for the tests, the odd ones among them."""

import random

import pyarrow as pa

# Column names the operators use themselves, included to test for name collisions.
CONFLICTING_COLUMN_NAMES = (
    "block",
    "bucket",
    "digest",
    "found",
    "kind",
    "label",
    "length",
    "matches",
    "mentions",
    "n_replaced",
    "place",
    "row",
    "row_key",
    "row_no",
    "score",
    "side",
    "spans",
    "votes",
    "words",
)
SYLLABLES = {
    "ka": "ka ki ku ke ta ti tu na ni ma mi ra ri",
    "ol": "ol ob od og bor dor gor lob vod zog ov",
    "sh": "sch ei ung äch pf tz heit eu üss wen",
}


def generate_text(seed, n_words, lang="ka"):
    """Generate ``n_words`` words of synthetic text, with five sentences per line."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    parts = []
    for i in range(n_words):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        word = word.capitalize() if i % 9 == 0 else word
        ends_sentence = i % 9 == 8 or i == n_words - 1
        parts.append(word + "." * ends_sentence + ("\n" if i % 45 == 44 else " "))
    return "".join(parts).rstrip()


def edited(text, seed, edits):
    """Return the text with ``edits`` randomly chosen words replaced by random strings."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), edits):
        words[i] = "".join(rng.choices("xyzqw", k=9))
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n "),
    (9004, "?! 12"),
    (9005, "é映画😀  \x00 " * 9),
    (9006, generate_text("twice", 30)),
    (9006, generate_text("twice", 30)),
    (None, generate_text("no id", 30)),
    (None, None),
    (-(1 << 62), generate_text("long", 30_000)),
]


def documents(spark, rows, extra_columns=()):
    """Build a DataFrame with doc_id, text, extra string columns and conflicting column names."""
    types = {"doc_id": pa.int64(), "text": pa.string()} | dict.fromkeys(
        extra_columns, pa.string()
    )
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(types.items())
    }
    conflicting = dict.fromkeys(
        CONFLICTING_COLUMN_NAMES, pa.array(["own"] * len(rows), pa.string())
    )
    return spark.createDataFrame(pa.table(columns | conflicting))
