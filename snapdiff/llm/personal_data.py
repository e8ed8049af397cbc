"""Finding and masking personal data, with Spark's own functions alone and without a shuffle.

A regular expression proposes spans, a validator such as a checksum confirms them, and words nearby move their score.
Each kind is searched on its own, leftmost and without overlaps; a proposal that fails is dropped and not tried again in
part. Positions count code points from 0, and ends are exclusive.

The expressions are possessive and look behind, so that their time is linear and their stack flat on any text.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.columns import make_struct

MIN_SCORE = 0.5
# Score boost for a supporting word, penalty for an opposing word, and context window in characters on either side.
SUPPORT, OPPOSITION, CONTEXT_CHARS = 0.3, 0.2, 40

# Country codes by IBAN length (ISO 13616).
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

_SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT, score: DOUBLE>>"
_SCAN_BLOCK_SIZE = 64
_TEXT_BLOCK_SIZE = 1024


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data."""

    kind: str
    # A Java regex that must never match the empty string.
    pattern: str
    is_valid: Callable[[Column], Column]
    # Base score of a valid match with no context words nearby.
    score: float
    supporting: Sequence[str] = ()
    opposing: Sequence[str] = ()
    # Prefilter: the body of a regex character class that occurs in every match. If empty, any text may match.
    telltales: str = ""


def passes_luhn(digits: Column) -> Column:
    def add_digit(acc: Column, position: Column) -> Column:
        digit = F.ascii(F.substr(digits, -position, F.lit(1))) - ord("0")
        return acc + F.when(position % 2 == 1, digit).when(
            digit < 5, 2 * digit
        ).otherwise(2 * digit - 9)

    return (
        F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit) % 10
        == 0
    )


def passes_mod_97(account: Column) -> Column:
    """Validate the IBAN checksum: with the first four characters moved to the end, the value mod 97 must be 1."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


def _digit_validator(
    min_digits: int, max_digits: int, check: Callable[[Column], Column] | None = None
) -> Callable[[Column], Column]:
    """Build a validator that checks a match's digit count, then applies the optional ``check`` to its digits."""

    def is_valid(digits: Column) -> Column:
        return F.when(
            F.length(digits).between(min_digits, max_digits),
            check(digits) if check else True,
        ).otherwise(False)

    return lambda match: _let(F.regexp_replace(match, "[^0-9]", ""), is_valid)


def _is_valid_ipv4(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_valid_ssn(match: Column) -> Column:
    """Reject SSNs that are never issued: area 000, 666 or 9xx, or an all-zero group or serial number."""
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


def _build_iban_pattern() -> str:
    """Build the IBAN regex. Matches end at the country's length so trailing amounts or codes don't break the checksum."""
    country_patterns = [
        f"(?<=(?:{'|'.join(codes.split())})..)(?: ?[A-Z0-9]){{{n - 4}}}"
        for n, codes in IBAN_LENGTHS.items()
    ]
    bban_pattern = "|".join(
        [*country_patterns, "(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"]
    )
    return f"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{{2}}(?:{bban_pattern})(?![A-Za-z0-9])"


_numeric_recognizer = partial(Recognizer, telltales="0-9")

_CARD_CONTEXT_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "cvv",
    "expires",
)
_PHONE_CONTEXT_WORDS = ("phone", "telephone", "tel", "mobile", "cell", "fax", "call")
_NEGATIVE_CONTEXT_WORDS = ("order", "invoice", "tracking", "serial", "isbn", "sku")

# High-confidence recognizers: the checksum or format is enough, so opposing words never take them below ``MIN_SCORE``.
EMAIL = Recognizer(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    lambda match: F.lit(True),
    score=0.9,
    supporting=("email", "e-mail", "mail", "contact", "write"),
    telltales="@",
)
IP = _numeric_recognizer(
    "ip",
    r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    _is_valid_ipv4,
    score=0.75,
    supporting=("ip", "address", "host", "server", "client", "login"),
    opposing=("version", "release", "section", "chapter"),
)
CARD = _numeric_recognizer(
    "card",
    r"[0-9](?:[ -]?[0-9])++",
    _digit_validator(16, 19, passes_luhn),
    0.8,
    _CARD_CONTEXT_WORDS,
    _NEGATIVE_CONTEXT_WORDS,
)
PHONE = _numeric_recognizer(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    _digit_validator(8, 15),
    0.75,
    _PHONE_CONTEXT_WORDS,
    _NEGATIVE_CONTEXT_WORDS,
)
IBAN = _numeric_recognizer(
    "iban",
    _build_iban_pattern(),
    passes_mod_97,
    score=0.8,
    supporting=("iban", "account", "bank", "transfer", "bic", "swift"),
    opposing=_NEGATIVE_CONTEXT_WORDS,
)

# Low-confidence recognizers: prone to false positives, so they only reach ``MIN_SCORE`` near a supporting word.
SHORT_CARD = _numeric_recognizer(
    "short_card",
    CARD.pattern,
    _digit_validator(13, 15, passes_luhn),
    0.35,
    _CARD_CONTEXT_WORDS,
    _NEGATIVE_CONTEXT_WORDS,
)
# 16-digit card numbers that ``CARD`` misses because of an adjacent number, such as the expiry date.
EMBEDDED_CARD = _numeric_recognizer(
    "embedded_card",
    r"[2-6](?<![0-9].)[0-9](?<!2[0189])[0-9]{2}(?:"
    r"(?<=[0-9][ -][0-9]{4})(?:[ -]?[0-9]{4}){3}(?![0-9])|(?:[ -]?[0-9]{4}){3}(?=[ -][0-9]))",
    _digit_validator(16, 16, passes_luhn),
    score=0.35,
    supporting=_CARD_CONTEXT_WORDS,
    opposing=_NEGATIVE_CONTEXT_WORDS,
)
LOCAL_PHONE = _numeric_recognizer(
    "local_phone",
    r"(?=[(2-9])(?<![0-9+(-]|[0-9][ .])(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    _digit_validator(10, 10),
    score=0.35,
    supporting=_PHONE_CONTEXT_WORDS,
    opposing=_NEGATIVE_CONTEXT_WORDS,
)
SSN = _numeric_recognizer(
    "ssn",
    r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    _is_valid_ssn,
    score=0.35,
    supporting=("ssn", "social security", "taxpayer"),
    opposing=_NEGATIVE_CONTEXT_WORDS,
)
SECRET = _numeric_recognizer(
    "secret",
    r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}+",
    lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
    score=0.3,
    supporting=("token", "secret", "key", "apikey", "password", "passwd", "bearer"),
    opposing=("commit", "checksum", "sha", "md5", "public"),
)

RECOGNIZERS = (
    EMAIL,
    IP,
    CARD,
    PHONE,
    IBAN,
    SHORT_CARD,
    EMBEDDED_CARD,
    LOCAL_PHONE,
    SSN,
    SECRET,
)


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the PII spans scoring at least ``min_score``, as structs of ``kind``, ``start``, ``end`` and ``score``.

    Spans are ordered by recognizer, then by start offset. Spans of different kinds may overlap. Null text, and text
    with none of the recognizers' prefilter characters (``telltales``), yields an empty array without further matching.
    """
    spans = F.filter(
        F.concat(*(_match_spans(text, recognizer) for recognizer in recognizers)),
        lambda span: span.score >= min_score,
    )
    prefilter_chars = sorted({recognizer.telltales for recognizer in recognizers})
    may_match = (
        text.rlike(f"[{''.join(prefilter_chars)}]")
        if all(prefilter_chars)
        else text.isNotNull()
    )
    return F.when(may_match, spans).otherwise(_empty_spans())


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a placeholder such as ``<EMAIL>``. Overlapping spans merge into one mask."""

    def build_masked_text(
        sorted_spans: Column, max_ends: Column, blocks: Column
    ) -> Column:
        def masked_segment(span: Column, index: Column) -> Column:
            mask = F.concat(F.lit("<"), F.upper(span.kind), F.lit(">"))
            return F.when(
                span.start >= max_ends[index],
                F.concat(
                    _substring_from_blocks(blocks, max_ends[index], span.start), mask
                ),
            )

        suffix = F.substr(text, F.element_at(max_ends, -1) + 1)
        return F.concat(
            F.array_join(F.transform(sorted_spans, masked_segment), ""), suffix
        )

    def apply_masks(sorted_spans: Column) -> Column:
        bindings = make_struct(
            reaches=_let(
                sorted_spans["end"], lambda ends: _prefix_scan(ends, F.greatest)
            ),
            blocks=_blocks(text),
        )
        return _let(
            bindings,
            lambda bound: build_masked_text(sorted_spans, bound.reaches, bound.blocks),
        )

    def sort_key(span: Column) -> Column:
        return make_struct(
            start=span.start, shortness=-span.end, end=span.end, kind=span.kind
        )

    sorted_spans = F.sort_array(F.transform(spans, sort_key))
    return _let(
        sorted_spans,
        lambda bound_spans: F.when(
            F.size(bound_spans) > 0, apply_masks(bound_spans)
        ).otherwise(text),
    )


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``spans`` column to ``docs`` with the result of ``find_pii_spans`` for each text."""
    return docs.withColumn(
        "spans", find_pii_spans(F.col("text").cast("string"), recognizers, min_score)
    )


def mask_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """``docs`` with the personal data in ``text`` masked. Texts without any, null included, stay as they are."""
    text = F.col("text").cast("string")
    return docs.withColumn(
        "text", mask_spans(text, find_pii_spans(text, recognizers, min_score))
    )


def _match_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return a span for each valid match and null for each invalid one, or an empty array early if none is valid.

    Spark returns regex matches but not their offsets, so offsets come from a cumulative sum of match and gap lengths.
    """

    def build_span(match: Column, end: Column, blocks: Column) -> Column:
        start = end - F.length(match)
        left_context = _substring_from_blocks(
            blocks, F.greatest(start - CONTEXT_CHARS, F.lit(0)), start
        )
        context = F.concat_ws(
            " ", left_context, _substring_from_blocks(blocks, end, end + CONTEXT_CHARS)
        )
        score = _let(
            context, lambda bound_context: _context_score(bound_context, recognizer)
        )
        span = make_struct(
            kind=F.lit(recognizer.kind), start=start, end=end, score=score
        )
        return F.when(recognizer.is_valid(match), span)

    def matches_to_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, recognizer.pattern), 1, F.size(matches))
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        bindings = make_struct(
            ends=_let(
                segment_lengths, lambda lengths: _prefix_scan(lengths, operator.add)
            ),
            blocks=_blocks(text),
        )
        spans = _let(
            bindings,
            lambda bound: F.transform(
                matches,
                lambda match, i: build_span(match, bound.ends[i + 1], bound.blocks),
            ),
        )
        return F.when(
            F.exists(matches, lambda match: recognizer.is_valid(match)), spans
        ).otherwise(_empty_spans())

    return _let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), matches_to_spans
    )


def _context_score(context: Column, recognizer: Recognizer) -> Column:
    score = F.lit(recognizer.score)
    for words, delta in (
        (recognizer.supporting, SUPPORT),
        (recognizer.opposing, -OPPOSITION),
    ):
        if words:
            words_pattern = "|".join(rf"\Q{word}\E" for word in words)
            score += F.when(
                context.rlike(f"(?i)(?<![a-z])(?:{words_pattern})(?![a-z])"), delta
            ).otherwise(0.0)
    return F.round(F.greatest(F.least(score, F.lit(1.0)), F.lit(0.0)), 6)


def _empty_spans() -> Column:
    return F.array().cast(_SPANS_TYPE)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it on each use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the running aggregate of ``values`` under ``combine``.

    Appending to an array copies it, so the values are scanned in blocks to keep the cost low for large arrays.
    """

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items, F.array(initial), lambda acc, item: _extended(acc, combine, item)
        )

    def get_block(index: Column) -> Column:
        return F.slice(values, index * _SCAN_BLOCK_SIZE + 1, _SCAN_BLOCK_SIZE)

    zero = F.lit(0)
    block_indices = F.sequence(
        zero, F.floor(F.size(values) / _SCAN_BLOCK_SIZE).cast("int")
    )
    block_totals = F.transform(
        block_indices,
        lambda i: F.aggregate(get_block(i), zero, lambda acc, x: combine(acc, x)),
    )
    scanned_blocks = F.transform(
        scan(block_totals, zero),
        lambda carry, i: F.slice(scan(get_block(i), carry), 2, _SCAN_BLOCK_SIZE),
    )
    return F.concat(F.array(zero), F.flatten(scanned_blocks))


def _extended(
    acc: Column, combine: Callable[[Column, Column], Column], item: Column
) -> Column:
    return F.concat(acc, F.array(combine(F.element_at(acc, -1), item)))


def _blocks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_TEXT_BLOCK_SIZE}}}"), 0)


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Extract a substring from a text split into ``blocks``, avoiding a scan from the start of the text."""
    first_block, last_block = (
        F.floor(position / _TEXT_BLOCK_SIZE).cast("int") for position in (start, end)
    )
    joined_blocks = F.array_join(
        F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
    )
    return F.substr(joined_blocks, start % _TEXT_BLOCK_SIZE + 1, end - start)
