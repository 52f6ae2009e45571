"""PII detection and masking tests. All addresses and numbers are synthetic or published test values."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tests.llm.corpus import make_documents_df, make_edge_case_rows, read_document_rows
from tests.support import (
    assert_same_rows,
    get_test_data_dir,
    get_query_plan,
    collect_tuples,
)
from tradetally.llm import pii
from tradetally.llm.queries import personal_data

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def luhn(match):
    return (
        sum(
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(extract_digits(match)[::-1])
        )
        % 10
        == 0
    )


PLAIN_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 16 <= len(extract_digits(match)) <= 19 and luhn(match),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}
LISTED_RULES = {
    "listed_card": (
        r"(?<=[0-9][ -])[0-9]{16}(?![0-9])|(?<![0-9])[0-9]{16}(?=[ -][0-9])",
        luhn,
    ),
    "listed_phone": (r"\+[0-9] \([0-9]{3}\) [0-9]{3}-[0-9]{4}(?=[ ().-]+[0-9])", bool),
}


def brute_force(text, rules=PLAIN_RULES):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_pii_spans(spark, texts, **options):
    spans_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", pii.find_pii_spans(F.col("text"), **options)
    )
    return [spans for _, spans in sorted(collect_tuples(spans_df))]


def test_optimised_patterns_match_reference_patterns(spark):
    rng = random.Random(1)
    fragments = [
        *"a_.@-+ (1🎲\n",
        "x@y.z",
        "1.2",
        "255.",
        "256",
        "0007.",
        "99999999999",
        "+49 30",
        "12345",
        CARD_NUMBER,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        f"1 {CARD_NUMBER}",
        None,
        "é x@y.z 10.0.0.1 " * 3000,
    ]

    result = collect_pii_spans(spark, texts, recognizers=pii.CONTEXT_FREE_RECOGNIZERS)

    assert [
        [(s["kind"], s["start"], s["end"]) for s in spans] for spans in result
    ] == list(map(brute_force, texts))
    assert {span["kind"] for spans in result for span in spans} == PLAIN_RULES.keys()


def test_long_repetitive_inputs_do_not_hang_or_overflow_stack(spark):
    texts = [
        "a" * 500_000,
        "1" * 500_000,
        "1 " * 200_000,
        "+1" + "-" * 200_000,
        "x@" + "y." * 100_000,
    ]
    assert [len(spans) for spans in collect_pii_spans(spark, texts)] == [0, 0, 0, 0, 1]


def test_checksum_validation_and_context_scoring(spark):
    expected = {
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 0.65)],
        "Konto DE89370400440532013000": [("iban", 0.95)],
        "Konto DE89370400440532013001": [],
        "tracking DE89370400440532013000": [],
        "my Amex 378282246310005": [("short_card", 0.6)],
        "my Amex 378282246310006": [],
        "discard 378282246310005": [],
        "078-05-1120 is the SSN": [("ssn", 0.6)],
        "000-05-1120 is the SSN": [],
        "078-05-1120" + " " * 40 + "SSN": [],
        "version 1.2.3.4": [("ip", 0.55)],
        "host 1.2.3.4": [("ip", 1.0)],
        "call (555) 010-0199": [("national_phone", 0.6)],
        "part 555-010-0199": [],
        "call +1 (555) 010-0199": [("phone", 1.0)],
    }
    result = collect_pii_spans(spark, list(expected))
    assert [
        [(span["kind"], span["score"]) for span in spans] for spans in result
    ] == list(expected.values())


def test_detects_adjacent_numbers_separately(spark):
    card = CARD_NUMBER.replace(" ", "")
    result = collect_pii_spans(
        spark, [f"{card} {card} {card[:-1]}2", "+1 (555) 010-0199 192.168.100.1", card]
    )
    expected = [
        [("listed_card", 0), ("listed_card", 17)],
        [("ip", 18), ("listed_phone", 0)],
        [("card", 0)],
    ]
    assert [
        [(span["kind"], span["start"]) for span in spans] for spans in result
    ] == expected


def test_masking_merges_overlapping_spans_and_preserves_other_data(spark):
    masked = {
        f"🎲 ann@mail.example, {CARD_NUMBER}.": "🎲 <EMAIL>, <CARD>.",
        "bob@10.0.0.1": "<EMAIL>",
    }
    masked["é +1 (555) 010-0199; " * 5000] = "é <PHONE>; " * 5000
    rows, expected = (
        [*enumerate(texts), *make_edge_case_rows()]
        for texts in (masked, masked.values())
    )
    assert_same_rows(
        pii.mask_personal_data(make_documents_df(spark, rows)),
        make_documents_df(spark, expected),
    )
    assert pii.mask_personal_data(make_documents_df(spark, [])).collect() == []


def test_query_scans_once_without_python_udfs_or_shuffle(spark):
    def format_spans(spans):
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    def build_expected_summary(text):
        spans = brute_force(text)
        extra_spans = brute_force(text, LISTED_RULES)
        counts = (sum(span[0] == kind for span in spans) for kind in PLAIN_RULES)
        return (
            *counts,
            hashlib.sha256(format_spans(spans).encode()).hexdigest(),
            format_spans(spans + extra_spans),
        )

    result = personal_data(spark, get_test_data_dir("sf0.01"))

    expected = [
        (doc_id, *build_expected_summary(text))
        for doc_id, text in read_document_rows("sf0.01")
    ]
    assert_same_rows(result.drop("max_score"), expected)
    assert not re.findall("Python|Arrow|Pandas|Exchange", get_query_plan(result))
    assert get_query_plan(result).count("regexp_extract_all") == len(pii.RECOGNIZERS)
