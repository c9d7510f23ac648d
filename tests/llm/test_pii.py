"""Tests for replacing PII with surrogates. All names, addresses and numbers are fictitious."""

import ipaddress
import re
from collections import Counter

import pytest

from tests.llm.made_up import EDGE_CASE_ROWS, documents
from tests.support.compare import row_multiset
from wakeline.llm.entities import (
    name_mentions,
    generate_surrogate,
    structured_mentions,
    match_original_format,
)
from wakeline.llm.names import FAMILY, FEMALE, GIVEN_NAMES, MALE, SCRIPTS, detect_script
from wakeline.llm.pii import assign_surrogates, replace_personal_data

SECRET = b"made up for the test"


def shape(text):
    return re.sub(r"[^\W\d]", "a", re.sub(r"\d", "9", text))


@pytest.mark.parametrize(
    ("kind", "written"),
    [
        ("email", "jo.doe+7@mail.example.org"),
        ("phone", "+1 (916) 555-0139"),
        ("phone", "916.555.0139"),
        ("phone", "+44 20 7946 0958"),
        ("card", "4111 1111 1111 1111"),
        ("card", "1234567812345678"),
        ("ssn", "000-12-3456"),
        ("ipv4", "192.0.2.14"),
        ("iban", "DE00 1234 5678 9012 3456 78"),
    ],
)
def test_surrogate_preserves_entity_type_and_format(kind, written):
    (mention,) = structured_mentions(f"see ({written}).")
    assert mention[:3] == (5, 5 + len(written), kind)
    surrogate = match_original_format(
        written, kind, generate_surrogate(SECRET, kind, mention.value, 0)
    )
    assert surrogate != written and shape(surrogate) == shape(written)
    assert [detected.kind for detected in structured_mentions(surrogate)] == [kind]
    assert generate_surrogate(b"other", kind, mention.value, 0) != generate_surrogate(
        SECRET, kind, mention.value, 0
    )


def test_surrogates_have_valid_check_digits_and_addresses():
    card = [
        int(digit)
        for digit in generate_surrogate(SECRET, "card", "4111111111111112", 0)
    ]
    assert (
        sum(card[1::2]) + sum(sum(divmod(2 * digit, 10)) for digit in card[::2])
    ) % 10 == 0
    iban = generate_surrogate(SECRET, "iban", "GB00ABCD12345678901234", 0)
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    (mention,) = structured_mentions("at 2001:DB8:0::17, not at 2024:12:31")
    assert ipaddress.IPv6Address(generate_surrogate(SECRET, "ipv6", mention.value, 0))


def test_no_false_positives_on_text_resembling_pii():
    text = "Version 1.2.3.4.5 of 2024-01-31: pi is 3.14159265358979, 999.1.1.1 @ Apache License."
    assert not [*structured_mentions(text), *name_mentions(f"{text} Maria sings.")]


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    rows = [
        (1, "Maria Lopez met Mr. John Lopez. MARIA rang +1 (916) 555-0139."),
        (2, "Ms Lopez has 916-555-0139, as Ольга Иванова and Νίκος Παππάς know."),
    ]
    pseudonymized_df = replace_personal_data(documents(spark, rows), SECRET).orderBy(
        "row.doc_id"
    )
    doc1_words, doc2_words = (
        re.findall(r"\w+", row.row.text) for row in pseudonymized_df.collect()
    )
    maria, lopez, _, title, john, second_lopez, maria_upper, _, country_code, *phone = (
        doc1_words
    )
    assert not {"Maria", "Lopez", "John", "Ольга", "Иванова", "Νίκος", "Παππάς"} & {
        *doc1_words,
        *doc2_words,
    }
    assert (GIVEN_NAMES[maria.lower()], GIVEN_NAMES[john.lower()]) == (FEMALE, MALE)
    assert (title, second_lopez, maria_upper, country_code) == (
        "Mr",
        lopez,
        maria.upper(),
        "1",
    )
    assert doc2_words[1] == lopez and doc2_words[3:6] == phone != ["916", "555", "0139"]
    olga, ivanova, _, nikos, pappas = doc2_words[7:12]
    assert (GIVEN_NAMES[olga.lower()], GIVEN_NAMES[nikos.lower()]) == (FEMALE, MALE)
    assert detect_script(olga) is detect_script(ivanova) is SCRIPTS[
        "CYRILLIC"
    ] and ivanova.endswith("а")
    assert detect_script(nikos) is detect_script(pappas) is SCRIPTS[
        "GREEK"
    ] and pappas.endswith("ς")


def test_surrogates_do_not_collide_in_small_value_space(spark):
    entities = [(kind, name) for name, kind in list(GIVEN_NAMES.items())[::2]]
    entities += [(FAMILY, f"name{letter}") for letter in "abcdefghijklmnopqrstuvwxyz"]
    entities += [
        ("ipv4", f"1.{a}.{b}.{c}") for a in range(3) for b in range(9) for c in range(9)
    ]
    mentions_df = spark.createDataFrame(entities * 2, "kind STRING, value STRING")
    assignments = assign_surrogates(mentions_df, SECRET).collect()
    surrogates = {(row.kind, row.surrogate) for row in assignments}
    assert sorted((row.kind, row.value) for row in assignments) == sorted(entities)
    assert len(surrogates) == len(entities) and not surrogates & set(entities)


def test_edge_cases_are_unchanged_and_hot_key_gets_one_surrogate(spark, as_if_large):
    skewed_rows = [(None, "😀 a@example.org")] * 40 + [
        (1, "😀" + " a@example.org" * 5001)
    ]
    docs = documents(spark, skewed_rows + EDGE_CASE_ROWS)
    pseudonymized_df = replace_personal_data(docs, SECRET)
    assert pseudonymized_df.select("row.*").dtypes == docs.dtypes
    rows = row_multiset(pseudonymized_df, "row.doc_id", "row.text", "n_replaced")
    assert Counter(row[:2] for row in rows.elements() if not row[2]) == Counter(
        EDGE_CASE_ROWS
    )
    word_counts = Counter(
        word for _, text, n in rows.elements() if n for word in text.split()
    )
    assert (
        sorted(word_counts.values()) == [41, 5041]
        and "a@example.org" not in word_counts
    )


def test_handles_empty_input_and_rejects_empty_secret(spark):
    assert replace_personal_data(documents(spark, []), SECRET).isEmpty()
    with pytest.raises(ValueError, match="secret"):
        replace_personal_data(documents(spark, []), b"")
