"""Detect and mask personally identifiable information (PII) using only built-in Spark functions, without a shuffle.

For each PII kind, a regex finds leftmost non-overlapping candidate spans, a validator accepts or rejects each one,
and context keywords adjust its score. Patterns are possessive and only match from the start of a character run, so
they find the same spans as their naive equivalents in linear time and constant stack space.
"""

import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetally.llm.arrays import (
    gaps_between,
    let,
    merge_spans,
    running_totals,
    span_length,
)

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.3
CONTEXT_PENALTY = 0.2


@dataclass(frozen=True)
class Recognizer:
    """A PII detection rule. Nearby `supporting` and `opposing` keywords (case-insensitive) raise and lower the score.

    Every match of `pattern` must contain a digit or an @, because texts with neither are skipped.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    supporting: str
    opposing: str = "order|invoice|serial|tracking|isbn|sku"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _has_digit_count(fewest: int, most: int, match: Column) -> Column:
    return F.length(_extract_digits(match)).between(fewest, most)


def _passes_luhn(fewest: int, most: int, match: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    values = F.transform(F.split(F.reverse(_extract_digits(match)), ""), weight_digit)
    checksum = F.aggregate(values, F.lit(0), lambda acc, x: acc + x)
    return F.when(_has_digit_count(fewest, most, match), checksum % 10 == 0).otherwise(
        False
    )


def _passes_mod_97(match: Column) -> Column:
    rotated = F.regexp_replace(F.translate(match, " ", ""), "^(.{4})(.*)", "$2$1")
    values = F.transform(
        F.split(rotated, ""), lambda character: F.conv(character, 36, 10).cast("int")
    )
    remainder = F.aggregate(
        values,
        F.lit(0),
        lambda acc, x: (acc * F.when(x < 10, 10).otherwise(100) + x) % 97,
    )
    return (F.length(rotated) >= 15) & (remainder == 1)


def _has_valid_octets(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000")


_DIGIT_GROUPS = r"[0-9](?:[ -]?[0-9])++"
_CARD_WORDS = "card|credit|debit|visa|mastercard|amex|carte|karte|kreditkarte|tarjeta"
_PHONE_WORDS = "phone|telephone|tel|call|mobile|fax|telefon|téléphone|teléfono"
_NATIONAL_NUMBER = r"(?:\([0-9]{3}\) ?|[0-9]{3}[-.])[0-9]{3}[-.][0-9]{4}(?![0-9])"

# Valid matches score at least MIN_SCORE regardless of context.
CONTEXT_FREE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        score=0.9,
        supporting="email|mail|contact|courriel|correo",
        opposing="example|sample",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _has_valid_octets,
        score=0.75,
        supporting="ip|host|login",
        opposing="version|release",
    ),
    Recognizer(
        "card",
        _DIGIT_GROUPS,
        functools.partial(_passes_luhn, 16, 19),
        score=0.8,
        supporting=_CARD_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        functools.partial(_has_digit_count, 8, 15),
        score=0.75,
        supporting=_PHONE_WORDS,
    ),
)
# Context keywords determine whether these matches reach MIN_SCORE.
CONTEXT_DEPENDENT_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _passes_mod_97,
        score=0.65,
        supporting="iban|account|bank|konto|compte|cuenta",
    ),
    Recognizer(
        "short_card",
        _DIGIT_GROUPS,
        functools.partial(_passes_luhn, 13, 15),
        score=0.3,
        supporting=_CARD_WORDS,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_valid_ssn,
        score=0.3,
        supporting="ssn|social security",
    ),
    Recognizer(
        "national_phone",
        rf"(?=[(0-9])(?<![(0-9]|[0-9][ .-]){_NATIONAL_NUMBER}",
        F.isnotnull,
        score=0.3,
        supporting=_PHONE_WORDS,
    ),
    # Handle adjacent numbers, which the greedy patterns above capture as one match that then fails the length check.
    Recognizer(
        "listed_card",
        r"[0-9](?<![0-9]{2})[0-9]{15}(?![0-9])(?:(?=[ -][0-9])|(?<=[0-9][ -][0-9]{16}))",
        functools.partial(_passes_luhn, 16, 16),
        score=0.6,
        supporting=_CARD_WORDS,
    ),
    Recognizer(
        "listed_phone",
        rf"\+[0-9]{{1,3}}[ -]?{_NATIONAL_NUMBER}(?=[ ().-]++[0-9])",
        F.isnotnull,
        score=0.6,
        supporting=_PHONE_WORDS,
    ),
)
RECOGNIZERS = CONTEXT_FREE_RECOGNIZERS + CONTEXT_DEPENDENT_RECOGNIZERS


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array of (start, end, kind, score) spans, ordered by recognizer and then by start.

    Offsets are zero-based, in code points, with exclusive ends. Spans of different kinds may overlap. Texts are
    searched in full regardless of length. Null and empty texts return an empty array.
    """

    def apply_recognizers(valid_text: Column) -> Column:
        spans = F.concat(
            *(_scored_spans(valid_text, recognizer) for recognizer in recognizers)
        )
        accepted_spans = F.filter(spans, lambda span: span["score"] >= min_score)
        return F.when(valid_text.rlike("[0-9@]"), accepted_spans).otherwise(F.array())

    return let(F.make_valid_utf8(F.coalesce(text, F.lit(""))), apply_recognizers)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a tag such as <EMAIL>. Overlapping spans are merged and use the first span's tag."""

    def rebuild_text(characters: Column, merged_spans: Column) -> Column:
        def render_gap_and_tag(gap: Column, span: Column) -> Column:
            gap_text = F.array_join(
                F.slice(characters, gap["start"] + 1, span_length(gap)), ""
            )
            return F.concat_ws(
                "", gap_text, F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            )

        return F.array_join(
            F.zip_with(
                gaps_between(merged_spans, F.size(characters)),
                merged_spans,
                render_gap_and_tag,
            ),
            "",
        )

    def mask(merged_spans: Column) -> Column:
        # Use a character array: slicing it is O(slice length), whereas substring is O(offset into the text).
        masked_text = let(
            F.split(F.make_valid_utf8(text), ""),
            lambda characters: rebuild_text(characters, merged_spans),
        )
        return F.when(F.size(merged_spans) > 0, masked_text).otherwise(text)

    return let(merge_spans(spans), mask)


def mask_personal_data(docs_df: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Mask PII in the `text` column. Null texts, texts with no detected PII and other columns are unchanged.

    Rows are masked independently, so null ids are allowed, duplicates are kept, and empty input gives an empty result.
    """
    text = F.col("text")
    return docs_df.withColumn(
        "text", mask_spans(text, find_pii_spans(text, min_score=min_score))
    )


def _scored_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return a span for each match of one recognizer, with a null score if the match fails validation.

    Spark returns the matches and the gaps between them but no offsets, so offsets are computed from cumulative lengths.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            context_chars = F.lit(CONTEXT_CHARS)
            context = F.concat_ws(
                " ", F.right(gaps[i], context_chars), F.left(gaps[i + 1], context_chars)
            )
            return F.struct(
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                F.when(
                    recognizer.confirms(matches[i]), _score(context, recognizer)
                ).alias("score"),
            )

        offset_deltas = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(running_totals(offset_deltas), build_span)

    def build_spans_if_matched(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), build_spans_if_matched
    )


def _score(context: Column, recognizer: Recognizer) -> Column:
    def contains_any(keywords: str) -> Column:
        return context.rlike(rf"(?iU)\b(?:{keywords})\b").cast("double")

    adjustment = CONTEXT_BOOST * contains_any(
        recognizer.supporting
    ) - CONTEXT_PENALTY * contains_any(recognizer.opposing)
    return F.round(F.least(adjustment + recognizer.score, F.lit(1.0)), 4)
