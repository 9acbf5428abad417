"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import random
import re

import pytest

from orderflow.llm.sanitising import DisclosurePolicy, sanitise
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_doc,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_executed_plan, make_df


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    weighted = (
        digit << pos % 2 for pos, digit in enumerate(extract_digits(text)[::-1])
    )
    return (
        12 <= len(extract_digits(text)) <= 19
        and sum(n // 10 + n % 10 for n in weighted) % 10 == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pii_spans_match_reference_patterns(spark):
    rng = random.Random(4)
    fragments = [*"a_@..- (🌿é1\n", "@x.y", "+1", "0255", "256"]
    fragments += ["1.2.3", "4111 1111 1111 1111", "555-0100", "+4222222222222"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(1500)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.2.3.4", "1.2.3.4@5.6"]
    result = sanitise(
        documents(spark, [make_doc(n, text) for n, text in enumerate(texts)])
    ).collect()
    assert len(result) == len(texts)
    for row in result:
        assert [
            span[:3] for span in row.spans if span.kind != "term"
        ] == reference_spans(row.text)
        redacted_positions = {
            pos for span in row.spans for pos in range(span.start, span.end)
        }
        unredacted_text = "".join(
            char for pos, char in enumerate(row.text) if pos not in redacted_positions
        )
        assert re.sub(r"\[\w+\]", "", row.sanitised) == unredacted_text


@pytest.fixture
def letters(spark):
    # The email appears in 2 of 64 documents, so its information content is 5 bits. "Quillon" appears
    # only in those two and discloses all 5; "Ashby" is in four (4 bits); "write" is in sixteen (2 bits).
    # "of", "says" and "once" each appear only in one of the two: 4.6 bits after smoothing.
    texts = [
        "Quillon of Ashby: write to qa@example.org. QUILLON is in.",
        "🌿 write QA@example.org, says Quillon in Ashby once",
        *["Ashby is a town"] * 2,
        *["write more"] * 14,
        *["to be in it is to say so"] * 46,
    ]
    return documents(spark, [make_doc(n, text) for n, text in enumerate(texts)])


def test_identifying_terms_are_removed_or_generalised_without_python_udfs(letters):
    result = sanitise(letters, DisclosurePolicy(generalise_at=0.79))
    assert not re.search("Python|Arrow", get_executed_plan(result))
    changed = {
        row.doc_id: row.sanitised
        for row in result.collect()
        if row.sanitised != row.text
    }
    assert changed == {
        0: " [word] [name]: write to [email].  is in.",
        1: "🌿 write [email], [word]  in [name] [word]",
    }


def test_applies_custom_thresholds_and_taxonomy(spark, letters):
    taxonomy = make_df(spark, "term string, broader string", [("write", "contact")])
    policy = DisclosurePolicy(generalise_at=0.39, remove_at=2)
    result = sanitise(letters, policy, taxonomy).where("doc_id = 1").first()
    assert result.sanitised == "🌿 [contact] [email], [word] [name] in [name] [word]"


def test_single_cooccurrence_is_scored_and_weak_association_is_smoothed_out(spark):
    # The email carries 6 bits. "Ashby" discloses 5 bits before smoothing and 4.6 after.
    texts = ["Quillon, Ashby: qa@example.org", "Ashby", *["a town"] * 62]
    result = sanitise(
        documents(spark, [make_doc(n, text) for n, text in enumerate(texts)])
    )
    assert result.where("doc_id = 0").first().sanitised == "[name], Ashby: [email]"


def test_redacts_names_regardless_of_distance_from_pii(spark):
    gap = "so " * 50
    expected = {
        f"Quillon {gap}qa@example.org": f" {gap}[email]",
        f"qa@example.org {gap}Quillon": f"[email] {gap}",
        "Tarvek tv@example.org": " [email]",
        "tv@example.org Tarvek": "[email] ",
        f"Tarvek {gap}tv@example.org": f" {gap}[email]",
        "Orlith4111111111111111": "[name][card]",
    }
    texts = [*expected, *[gap] * 58]
    result = sanitise(
        documents(spark, [make_doc(n, text) for n, text in enumerate(texts)])
    )
    assert_rows_equal(
        result.select("text", "sanitised"),
        [(text, expected.get(text, text)) for text in texts],
    )


def test_redacts_all_names_in_duplicated_contact_list(spark):
    contact_list = " ".join(f"Name{n}x u{n}@example.org" for n in range(1000))
    texts = [*[contact_list] * 2, *["so"] * 6]
    result = sanitise(
        documents(spark, [make_doc(n, text) for n, text in enumerate(texts)])
    )
    expected = " ".join([" [email]"] * 1000)
    assert_rows_equal(result.where("doc_id < 2").select("sanitised"), [(expected,)] * 2)


def test_preserves_edge_case_rows_and_fully_redacts_long_inputs(spark):
    addresses = " ".join(f"u{n}@example.org" for n in range(5000))
    stress_cases = {
        addresses: " ".join(["[email]"] * 5000),
        "x" * 200_000 + " @ a@" + "b." * 20_000 + "c": "x" * 200_000 + " @ [email]",
    }
    rows = [*EDGE_CASE_ROWS, *(make_doc(None, text) for text in stress_cases)]
    result = sanitise(with_conflicting_columns(documents(spark, rows))).select(
        "doc_id", "sanitised", "row"
    )
    assert_rows_equal(
        result,
        [(row[0], stress_cases.get(row[1], row[1]), "in the way") for row in rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert sanitise(documents(spark, [])).collect() == []
