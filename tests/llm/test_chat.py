"""Tests for normalizing chat records into canonical turns, then formatting and parsing them.

All conversations are synthetic.
"""

import json
import random

import pytest
from pyspark.sql import functions as F

from tests.support.compare import row_multiset
from wakeline.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    Turn,
    normalize_turns,
    collect_turns,
)
from wakeline.llm.chat_template import ChatTemplate, extract_loss_text

ASKED = ("user", "2 + 2?")
ANSWERED = ("assistant", "4")
SYSTEM_TURN = ("system", "Be brief.")
TURNS_SCHEMA = "conv_id BIGINT, turns ARRAY<STRUCT<role: STRING, text: STRING>>"

RECORDS = [
    (
        {
            "messages": [
                {"role": "user", "content": "2 + 2?"},
                {"content": None, "role": "tool"},
            ]
        },
        ("messages", (ASKED, ("tool", ""))),
    ),
    (
        {
            "messages": [{"author": {"role": "user"}, "body": {"text": "2 + 2?"}}],
            "id": 7,
        },
        ("authored_messages", (ASKED,)),
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "2 + 2?"},
                {"from": "gpt", "value": 4},
            ]
        },
        ("speakers", (ASKED, ANSWERED)),
    ),
    (
        {
            "completion": "4",
            "prompt": "2 + 2?",
            "meta": {"answer": "x"},
            "system": "Be brief.",
        },
        ("prompt_completion", (SYSTEM_TURN, ASKED, ANSWERED)),
    ),
    (
        {"instruction": "Add.", "input": "2 + 2?", "output": "4", "system": None},
        ("instruction_output", (("user", "Add.\n\n2 + 2?"), ANSWERED)),
    ),
    (
        {"instruction": "2 + 2?", "response": "4"},
        ("instruction_response", (ASKED, ANSWERED)),
    ),
    ({"question": "?", "answer": "4", "completion": "5"}, (None, None)),
    ({"messages": {"role": "user", "content": "not a list"}}, (None, None)),
    ({"messages": []}, (None, None)),
    ([1], (None, None)),
    (None, (None, None)),
]


def records(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "conv_id BIGINT, record STRING")
    return df.selectExpr("*", "1 AS value", "2 AS paths", "3 AS layout")


def test_detects_layout_from_fingerprint(spark):
    texts = [json.dumps(record) for record, _ in RECORDS] + ['{"prompt": ', "", None]
    expected = [result for _, result in RECORDS] + [(None, None)] * 3
    actual = row_multiset(
        normalize_turns(records(spark, texts)), "conv_id", "(layout, turns)"
    )
    assert dict(list(actual)) == dict(enumerate(expected))


def test_unknown_layout_reports_paths_and_can_be_declared(spark):
    df = records(spark, ['{"pair": {"q": "2 + 2?", "a": "4"}, "tags": [{"n": 1}]}'])
    paths = normalize_turns(df).first().paths
    assert paths == ["pair", "pair.a", "pair.q", "tags", "tags[]", "tags[].n"]
    layout = Layout("pair", (Turn("user", ("pair.q",)), Turn("assistant", ("pair.a",))))
    assert list(row_multiset(normalize_turns(df, [*LAYOUTS, layout]), "turns")) == [
        ((ASKED, ANSWERED),)
    ]
    with pytest.raises(ValueError, match="same fields"):
        normalize_turns(df, [layout, Layout("twin", layout.parts)])


def test_collect_turns_orders_by_turn_with_ties_and_nulls(spark):
    rows = [(1, 2, *ANSWERED), (1, None, "tool", None), (1, 1, *ASKED), (1, 1, *ASKED)]
    rows += [(1, 1, None, "x"), (None, 0, *SYSTEM_TURN)]
    df = spark.createDataFrame(
        rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    )
    assert set(row_multiset(collect_turns(df.withColumn("turns", F.lit(0))))) == {
        (1, (("", "x"), ASKED, ASKED, ANSWERED, ("tool", ""))),
        (None, (SYSTEM_TURN,)),
    }


def test_format_returns_escaped_text_and_loss_spans(spark):
    turns = [("user", "é<|im_end|>"), ("assistant", "a\\b")]
    (row,) = (
        ChatTemplate()
        .format(spark.createDataFrame([(1, turns)], TURNS_SCHEMA))
        .collect()
    )
    assert row.formatted == (
        "<|im_start|>user\né<\\|im_end|><|im_end|>\n<|im_start|>assistant\na\\b<|im_end|>\n"
    )
    assert row.loss_spans == [(62, 65, 63, 66)]


def test_adversarial_turns_round_trip(spark):
    rng, template = random.Random(1), ChatTemplate()
    pieces = [
        "<|im_end|>",
        "<|im_start|>",
        "<",
        "|",
        "\\",
        "\n",
        "assistant",
        "$1",
        "😀",
        " ",
        "%",
    ]

    def fuzz_text():
        return "".join(rng.choices(pieces, k=rng.randint(0, 8)))

    def fuzz_turns(count):
        return [
            (rng.choice(["user", "assistant", fuzz_text()]), fuzz_text())
            for _ in range(count)
        ]

    conversations = [fuzz_turns(count) for count in [*range(30), 85, 86, 3000]] + [
        [("assistant", "x" * 10**6)]
    ]
    df = spark.createDataFrame(list(enumerate(conversations)), TURNS_SCHEMA).selectExpr(
        "*", "0 AS parts"
    )
    text = F.col("formatted")
    spans = F.col("loss_spans")
    parsed_df = template.format(df).select(
        "*", template.parse(text), extract_loss_text(text, spans)
    )
    for conv_id, formatted, loss_spans, parsed, loss_text in parsed_df.collect():
        answers = [text for role, text in conversations[conv_id] if role == "assistant"]
        assert parsed == conversations[conv_id]
        assert formatted.count("<|") == 2 * len(parsed)
        assert loss_text == "".join(answers)
        span_texts = [
            formatted[span.start : span.end].replace("\\", "") for span in loss_spans
        ]
        assert span_texts == [answer.replace("\\", "") for answer in answers]


def test_handles_nulls_and_empty_input(spark):
    df = spark.createDataFrame([(1, None), (None, [(None, None), None])], TURNS_SCHEMA)
    assert set(row_multiset(ChatTemplate().format(df))) == {
        (1, None, None),
        (None, "<|im_start|>\n<|im_end|>\n" * 2, ()),
    }
    assert ChatTemplate().format(normalize_turns(records(spark, []))).isEmpty()


def test_rejects_control_strings_not_covered_by_escaping():
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(start="[INST]")
