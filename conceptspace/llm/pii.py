"""Detect PII using regex matching, checksum validation and context-based scoring.

Detection is a single column expression, so a scan needs no shuffle or Python worker.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    conv,
    forall,
    least,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    reverse,
    split,
    struct,
    transform,
    when,
)

from conceptspace.llm.rows import text_or_empty
from conceptspace.llm.spans import select_by_rule, find_matches, redact, total

MIN_SCORE = 0.5
_CONTEXT_BOOST = 0.3
_CONTEXT_PENALTY = 0.2
# Words suggesting that a nearby number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = (
    "version",
    "build",
    "isbn",
    "sku",
    "serial",
    "invoice",
    "order",
    "tracking",
)

# SEPA country codes, keyed by IBAN length (ISO 13616).
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|VA",
    23: "GI",
    24: "AD|CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS",
    27: "FR|GR|IT|MC|SM",
    28: "CY|HU|PL",
    31: "MT",
}


class Recognizer(NamedTuple):
    """Detection rule for one kind of PII.

    A match of ``pattern`` that passes the optional ``confirms`` validator gets the base ``score``,
    which is boosted if any of the ``context_words`` appears nearby.
    """

    kind: str
    pattern: str
    score: float
    context_words: Sequence[str]
    confirms: Callable[[Column], Column] | None = None


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _weighted_digit_sum(
    digits: Column, apply_weight: Callable[[Column, Column], Column]
) -> Column:
    characters = split(digits, "")
    return total(
        transform(
            characters, lambda digit, index: apply_weight(digit.cast("int"), index)
        )
    )


def passes_luhn(value: Column) -> Column:
    """Check whether the digits of ``value`` pass the Luhn checksum."""

    def apply_weight(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return _weighted_digit_sum(reverse(_extract_digits(value)), apply_weight) % 10 == 0


def passes_mod97(value: Column) -> Column:
    """Check whether an IBAN passes the mod-97 checksum (ISO 7064)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _is_routing_number(value: Column) -> Column:
    weights = lit([3, 7, 1])
    return (
        _weighted_digit_sum(value, lambda digit, index: digit * weights[index % 3]) % 10
        == 0
    )


def _is_card_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(13, 19) & passes_luhn(value)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_ipv4(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_ipv6(value: Column) -> Column:
    num_groups = regexp_count(value, lit("[^:]+"))
    num_double_colons = regexp_count(value, lit("::"))
    return ((num_double_colons == 0) & (num_groups == 8)) | (
        (num_double_colons == 1) & (num_groups < 8)
    )


_IBAN_PATTERN = "|".join(
    f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)

# Possessive quantifiers and lookbehinds keep Java regex matching linear and prevent stack
# overflows on long inputs.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("email", "mail", "contact"),
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.7,
        ("ip", "address", "host", "client"),
        _is_ipv4,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        ("card", "credit", "debit", "visa", "mastercard", "amex", "cvv"),
        _is_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        ("phone", "tel", "call", "mobile", "fax"),
        _is_phone_number,
    ),
    Recognizer(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])(?<!\w)(?:{_IBAN_PATTERN})(?!\w)",
        0.9,
        ("iban", "bank", "account", "transfer"),
        passes_mod97,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+(?!:?\w)",
        0.6,
        ("ip", "ipv6", "address", "host", "client"),
        _is_ipv6,
    ),
    Recognizer(
        "ssn",
        r"(?=[0-8])(?<![\w-])(?!000|666)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])",
        0.4,
        ("ssn", "social security", "taxpayer"),
    ),
    Recognizer(
        "routing",
        r"[0-9](?<!\w[0-9])[0-9]{8}(?!\w)",
        0.3,
        ("routing", "aba", "bank"),
        _is_routing_number,
    ),
    Recognizer(
        "local_number",
        r"(?=[(2-9])(?<![\w+.-])(?<![0-9] )"
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?!\w)",
        0.4,
        ("phone", "tel", "call", "mobile", "fax"),
    ),
)


def _contains_any_word(context: Column, words: Sequence[str]) -> Column:
    words_pattern = "|".join(rf"\Q{word}\E" for word in words) or "(?!)"
    return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{words_pattern})(?!\p{{L}})").cast(
        "int"
    )


def _score_match(match: Column, recognizer: Recognizer) -> Column:
    """Return the confidence score of a match, or null if it fails validation."""
    boost = _CONTEXT_BOOST * _contains_any_word(
        match["context"], recognizer.context_words
    )
    penalty = _CONTEXT_PENALTY * _contains_any_word(
        match["context"], _NEGATIVE_CONTEXT_WORDS
    )
    score = F.round(least(recognizer.score + boost - penalty, lit(1.0)), 2)
    return (
        when(recognizer.confirms(match["value"]), score)
        if recognizer.confirms
        else score
    )


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Detect PII in ``documents`` and add ``personal_data`` and ``redacted_text`` columns.

    ``personal_data`` is an array of ``(kind, start, end, score)`` in ``recognizers`` order, then by
    start. Recognizers run independently, so their spans may overlap. At the default ``min_score``,
    valid email and IPv4 addresses, card numbers, international phone numbers and IBANs are always
    reported; national-format numbers require a nearby context word.

    Only ``text`` is read, without truncation. Rows are processed independently, so duplicate rows
    and null IDs are preserved. Null or empty text has no spans and is copied to ``redacted_text``
    unchanged. Empty input produces empty output. Other columns pass through, except that existing
    columns with the output names are replaced.
    """
    kinds = lit([recognizer.kind for recognizer in recognizers])

    def to_scored_span(match: Column) -> Column:
        scores = [_score_match(match, recognizer) for recognizer in recognizers]
        return struct(
            kinds[match["rule"]].alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            select_by_rule(match["rule"], scores).alias("score"),
        )

    candidates = find_matches(
        text_or_empty(), [recognizer.pattern for recognizer in recognizers]
    )
    spans = F.filter(
        transform(candidates, to_scored_span), lambda span: span["score"] >= min_score
    )
    annotated_df = documents.withColumn("personal_data", spans)
    return annotated_df.withColumn(
        "redacted_text", redact(col("text"), col("personal_data"))
    )
