"""PII detection: regexes find candidate spans, validators confirm them, and context keywords adjust their scores."""

import ipaddress
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirekind.llm.documents import sanitize_text

MIN_SCORE = 0.5

# Keywords within CONTEXT_WINDOW_CHARS of a span raise or lower its score by CONTEXT_WEIGHT.
CONTEXT_WINDOW_CHARS = 40
CONTEXT_WEIGHT = 0.3

_SPANS_SCHEMA = "array<struct<kind string, start long, end long, score double>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)
_WORD_PATTERN = regex.compile(r"\b\p{L}+\b")


class Span(NamedTuple):
    """A detected PII span. ``start`` and ``end`` are code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


class Detector(NamedTuple):
    """A detection rule for one kind of PII.

    ``confirm`` returns the length of a match's valid prefix, or 0 if it has none. ``prior`` is the base score.
    """

    kind: str
    finditer: Callable[[str], Iterator]
    confirm: Callable[[str], int]
    prior: float
    supporting: frozenset[str]


def passes_luhn(number: str) -> bool:
    digits = _extract_digits(number)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Validate the ISO 13616 checksum: with the first four characters moved to the end, the number mod 97 must be 1."""
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if "0" <= char <= "9"]


def _is_ipv4(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return sum(map(bool, text.split(":"))) >= 3 and bool(_extract_digits(text))


def _is_card_number(text: str) -> bool:
    return 13 <= len(_extract_digits(text)) <= 19 and passes_luhn(text)


def _is_phone_number(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


def _is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_routing_number(text: str) -> bool:
    return (
        sum(
            weight * digit
            for weight, digit in zip((3, 7, 1) * 3, _extract_digits(text), strict=True)
        )
        % 10
        == 0
    )


def _valid_iban_length(text: str) -> int:
    """Return the length of the longest valid IBAN prefix, or 0 if there is none.

    The pattern also matches uppercase words after an IBAN, so trailing groups are dropped until the checksum passes.
    """
    while len(text.replace(" ", "")) >= 15:
        if passes_mod_97(text):
            return len(text)
        text = text.rpartition(" ")[0]
    return 0


def _full_match_validator(is_valid: Callable[[str], bool]) -> Callable[[str], int]:
    return lambda text: len(text) if is_valid(text) else 0


def _make_detector(
    kind: str,
    pattern: str,
    validator: Callable[[str], int],
    prior: float,
    keywords: str,
) -> Detector:
    return Detector(
        kind,
        regex.compile(pattern).finditer,
        validator,
        prior,
        frozenset(keywords.split()),
    )


# Context keywords for each kind of PII in English, German, French and Spanish. Negative keywords apply to all kinds.
_EMAIL_KEYWORDS = "email mail contact kontakt courriel correo"
_IP_KEYWORDS = "ip host client address adresse dirección"
_CARD_KEYWORDS = (
    "card credit debit visa mastercard amex karte kreditkarte carte tarjeta"
)
_PHONE_KEYWORDS = (
    "phone tel telephone call mobile cell fax telefon handy téléphone teléfono móvil"
)
_BANK_KEYWORDS = "iban bank account transfer konto compte banque cuenta banco"
_NEGATIVE_KEYWORDS = frozenset(
    "version build release isbn sku serial order invoice tracking part checksum".split()
)

# The email and IPv4 lookbehinds keep matching linear on long runs of letters or digits without changing the matches.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IPV4_PATTERN = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD_PATTERN = r"[0-9](?:[ -]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"
_IBAN_PATTERN = r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}\b"
_EMBEDDED_CARD_PATTERN = (
    r"\b(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})\b"
)
_EMBEDDED_PHONE_PATTERN = (
    r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}\b"
)
_IPV6_PATTERN = r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?!\w)"
_SSN_PATTERN = r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"
_LOCAL_PHONE_PATTERN = r"(?<![\w+-])(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|0[1-9](?:[ ./-]?[0-9]){7,10})\b"

# Validated matches from these detectors are always reported, regardless of score.
BASE_DETECTORS = (
    _make_detector("email", _EMAIL_PATTERN, len, 0.9, _EMAIL_KEYWORDS),
    _make_detector(
        "ip", _IPV4_PATTERN, _full_match_validator(_is_ipv4), 0.6, _IP_KEYWORDS
    ),
    _make_detector(
        "card",
        _CARD_PATTERN,
        _full_match_validator(_is_card_number),
        0.7,
        _CARD_KEYWORDS,
    ),
    _make_detector(
        "phone",
        _PHONE_PATTERN,
        _full_match_validator(_is_phone_number),
        0.7,
        _PHONE_KEYWORDS,
    ),
)

# Validated matches from these must also reach the minimum score. The last three need a context keyword to do so.
SCORED_DETECTORS = (
    _make_detector("iban", _IBAN_PATTERN, _valid_iban_length, 0.8, _BANK_KEYWORDS),
    _make_detector(
        "embedded_card",
        _EMBEDDED_CARD_PATTERN,
        _full_match_validator(_is_card_number),
        0.5,
        _CARD_KEYWORDS,
    ),
    _make_detector(
        "embedded_phone",
        _EMBEDDED_PHONE_PATTERN,
        _full_match_validator(_is_phone_number),
        0.5,
        _PHONE_KEYWORDS,
    ),
    _make_detector(
        "ipv6", _IPV6_PATTERN, _full_match_validator(_is_ipv6), 0.6, _IP_KEYWORDS
    ),
    _make_detector(
        "ssn",
        _SSN_PATTERN,
        _full_match_validator(_is_social_security_number),
        0.4,
        "ssn social security taxpayer",
    ),
    _make_detector(
        "routing_number",
        r"\b[0-9]{9}\b",
        _full_match_validator(_is_routing_number),
        0.3,
        "routing aba bank",
    ),
    _make_detector(
        "local_phone",
        _LOCAL_PHONE_PATTERN,
        _full_match_validator(_is_phone_number),
        0.3,
        _PHONE_KEYWORDS,
    ),
)


def find_pii_spans(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """Return the PII spans in ``text``, ordered by detector and then by start offset.

    A span from a scored detector is skipped if earlier spans fully cover it.
    """
    spans, covered = [], bytearray(len(text))
    for index, detector in enumerate(BASE_DETECTORS + SCORED_DETECTORS):
        for span in _iter_validated_spans(detector, text):
            if index < len(BASE_DETECTORS) or (
                span.score >= min_score and 0 in covered[span.start : span.end]
            ):
                spans.append(span)
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return spans


def mask_spans(text: str, spans: list[Span]) -> str:
    """Replace each span with a placeholder such as ``<EMAIL>``. Overlapping spans share the first one's placeholder."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def with_pii_spans(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add a ``spans`` column, an array of (kind, start, end, score) that is empty for null or empty text.

    Each row's full text is scanned independently, with no shuffle. An existing ``spans`` column is replaced and
    all other columns are preserved. Empty input produces an empty DataFrame.
    """

    @F.arrow_udf(_SPANS_SCHEMA)
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                find_pii_spans(text, min_score) if text else []
                for text in _prefilter_texts(texts)
            ],
            _SPANS_ARROW_TYPE,
        )

    return docs.withColumn("spans", find_spans_udf(sanitize_text()))


def redact_pii(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Mask PII in the ``text`` column. Null text and text without PII are left unchanged.

    Duplicate rows and all other columns are preserved. Empty input produces an empty DataFrame.
    """

    def redact_or_none(text: str | None) -> str | None:
        return (
            mask_spans(text, spans)
            if text and (spans := find_pii_spans(text, min_score))
            else None
        )

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        return pa.array(map(redact_or_none, _prefilter_texts(texts)), texts.type)

    return docs.withColumn("text", F.coalesce(redact_udf(sanitize_text()), "text"))


def _prefilter_texts(texts: pa.Array) -> Iterator[str | None]:
    """Yield each text, or None if it contains no digit or ``@`` and therefore cannot match."""
    for text, may_match in zip(
        texts, pc.match_substring_regex(texts, "[0-9@]").to_pylist(), strict=True
    ):
        yield text.as_py() if may_match else None


def _iter_validated_spans(detector: Detector, text: str) -> Iterator[Span]:
    for match in detector.finditer(text):
        if length := detector.confirm(match[0]):
            start, end = match.start(), match.start() + length
            context = f"{text[max(0, start - CONTEXT_WINDOW_CHARS) : start]} {text[end : end + CONTEXT_WINDOW_CHARS]}"
            context_words = set(_WORD_PATTERN.findall(context.lower()))
            context_score = bool(context_words & detector.supporting) - bool(
                context_words & _NEGATIVE_KEYWORDS
            )
            yield Span(
                detector.kind,
                start,
                end,
                round(min(1.0, detector.prior + CONTEXT_WEIGHT * context_score), 2),
            )
