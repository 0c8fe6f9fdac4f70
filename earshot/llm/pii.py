"""Detect and redact personally identifiable information (PII).

A regular expression finds candidate spans, a validator (a checksum wherever the format has one) confirms them,
and context words raise or lower their scores. Each text is scanned independently, so no shuffle is needed.
"""

import ipaddress
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, isnotnull, when

from earshot.llm.batches import iter_values
from earshot.llm.corpus import decodable

BASE_KINDS = ("email", "ip", "card", "phone")
MIN_SCORE = 0.5

CONTEXT_CHARS = 48
CONTEXT_WEIGHT = 0.3
# Context words suggesting that a nearby number is a non-personal identifier.
NEGATIVE_CUES = frozenset(
    "build checksum commit invoice isbn order part release serial sku tracking version".split()
)

# Matches never cross line boundaries, and only lines containing one of these characters are scanned.
CANDIDATE_PATTERN = regex.compile(r"[0-9@=:_][^\n]*")
CONTEXT_WORD = regex.compile(r"\p{L}+")


def extract_digits(span: str) -> list[int]:
    return [int(character) for character in span if character.isdigit()]


def is_card_number(span: str) -> bool:
    """Check that the span has 13 to 19 digits and a valid Luhn checksum."""
    digits = extract_digits(span)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def is_iban(span: str) -> bool:
    """Validate the length and mod-97 checksum of an international bank account number."""
    compact = span.replace(" ", "")
    return (
        15 <= len(compact) <= 34
        and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1
    )


def is_french_insurance_number(span: str) -> bool:
    """Validate the mod-97 key that follows the 13-digit number."""
    number, key = divmod(int(span.replace(" ", "")), 100)
    return key == 97 - number % 97


def is_spanish_identity_number(span: str) -> bool:
    """Validate the mod-23 check letter that follows the 8-digit number."""
    return span[-1] == "TRWAGMYFPDXBNJZSQVHLCKE"[int(span[:8]) % 23]


def is_routing_number(span: str) -> bool:
    """Validate the weighted mod-10 checksum of a US bank routing number."""
    return (
        sum(
            weight * digit for weight, digit in zip((3, 7, 1) * 3, extract_digits(span))
        )
        % 10
        == 0
    )


def is_social_security_number(span: str) -> bool:
    area, group, serial = map(int, span.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_ipv4(span: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in span.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_ipv6(span: str) -> bool:
    try:
        ipaddress.IPv6Address(span)
    except ValueError:
        return False
    return sum(map(bool, span.split(":"))) >= 3


def is_phone_number(span: str) -> bool:
    return 9 <= len(extract_digits(span)) <= 15


def looks_random(span: str) -> bool:
    return (
        len(set(span)) >= 8
        and any(map(str.isdigit, span))
        and any(map(str.isalpha, span))
    )


@dataclass(frozen=True)
class Recognizer:
    """Detector for one kind of PII. A validated match gets the base ``score``, boosted if any ``cues`` are nearby."""

    kind: str
    pattern: "regex.Pattern"
    confirm: Callable[[str], bool]
    score: float
    cues: frozenset[str]

    @classmethod
    def of(
        cls,
        kind: str,
        pattern: str,
        validator: Callable[[str], bool],
        score: float,
        cues: str,
    ) -> "Recognizer":
        return cls(
            kind, regex.compile(pattern), validator, score, frozenset(cues.split())
        )

    def spans(
        self, text: str, line_ranges: list[tuple[int, int]]
    ) -> Iterator[tuple[str, int, int, float]]:
        for line_range in line_ranges:
            for match in self.pattern.finditer(text, *line_range):
                if self.confirm(match[0]):
                    yield self.kind, *match.span(), self.score_in_context(
                        text, *match.span()
                    )

    def score_in_context(self, text: str, start: int, end: int) -> float:
        context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
        context_words = set(CONTEXT_WORD.findall(context.lower()))
        evidence = bool(context_words & self.cues) - bool(context_words & NEGATIVE_CUES)
        return round(min(1.0, self.score + CONTEXT_WEIGHT * evidence), 2)


CARD_CUES = (
    "amex card carte credit debit karte kreditkarte mastercard payment tarjeta visa"
)
PHONE_CUES = (
    "call cell fax handy mobile móvil phone tel telefon telephone teléfono téléphone"
)
HOST_CUES = "address adresse client dirección host ip login server"
BANK_CUES = "aba account bank banque compte cuenta iban konto routing transfer wire"
SECRET_CUES = "api auth bearer credential key passwd password secret token"

# The lookbehinds in the first two patterns do not affect the matches; they stop the regex engine from
# retrying at every position in a long run of letters or digits.
RECOGNIZERS = (
    Recognizer.of(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
        0.9,
        "contact correo courriel email mail write",
    ),
    Recognizer.of("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", is_ipv4, 0.6, HOST_CUES),
    Recognizer.of("card", r"[0-9]++(?:[ -][0-9]++)*+", is_card_number, 0.7, CARD_CUES),
    Recognizer.of(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", is_phone_number, 0.7, PHONE_CUES
    ),
    Recognizer.of(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?<=[0-9][A-Z]?)\b",
        is_iban,
        0.8,
        BANK_CUES,
    ),
    Recognizer.of(
        "listed_card",
        r"(?<![\w.])[2-6][0-9]{3}(?:[0-9]{11,12}|([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})\b",
        is_card_number,
        0.6,
        CARD_CUES,
    ),
    Recognizer.of(
        "french_insurance",
        r"\b[12] ?[0-9]{2} ?[01][0-9] ?[0-9]{2} ?[0-9]{3} ?[0-9]{3} ?[0-9]{2}\b",
        is_french_insurance_number,
        0.6,
        "insee nir sociale sécurité vitale",
    ),
    Recognizer.of(
        "spanish_identity",
        r"\b[0-9]{8}-?[A-Z]\b",
        is_spanish_identity_number,
        0.6,
        "dni identidad nif",
    ),
    Recognizer.of(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        is_social_security_number,
        0.5,
        "security social ssn",
    ),
    Recognizer.of("routing", r"\b[0-9]{9}\b", is_routing_number, 0.3, BANK_CUES),
    Recognizer.of(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        is_ipv6,
        0.6,
        HOST_CUES,
    ),
    Recognizer.of(
        "local_phone",
        r"(?<![\w+])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}\b",
        is_phone_number,
        0.3,
        PHONE_CUES,
    ),
    Recognizer.of(
        "access_key",
        r"\b(?:AKIA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36})\b",
        bool,
        0.8,
        SECRET_CUES,
    ),
    Recognizer.of(
        "secret",
        r"""(?<=[=:] ?["']?)[A-Za-z0-9_+-]{16,}+""",
        looks_random,
        0.3,
        SECRET_CUES,
    ),
)

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"
ARROW_SPAN = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "score": pa.float64()}
)


def detect_pii_spans(
    text: Column | str,
    min_score: float = MIN_SCORE,
    always: Collection[str] = BASE_KINDS,
) -> Column:
    """Return a text's PII spans as ``(kind, start, end, score)``, ordered by kind and then by start.

    Validated spans of the kinds in ``always`` are returned regardless of score, and may overlap each other.
    Any other span must score at least ``min_score`` and must not be fully covered by earlier spans.
    Offsets are in code points. A null or empty text has no spans. Runtime is linear in the length of the text.
    """

    @arrow_udf(SPANS_TYPE)
    def detect_pii(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scan_text(value, min_score, always) for value in iter_values(texts)],
            pa.list_(ARROW_SPAN),
        )

    return detect_pii(decodable(text))


def redact(
    docs: DataFrame, min_score: float = MIN_SCORE, always: Collection[str] = BASE_KINDS
) -> DataFrame:
    """Replace the spans that ``detect_pii_spans`` finds in the ``text`` column with placeholders such as ``[EMAIL]``.

    Overlapping spans share the placeholder of the first. All rows and columns are preserved, and null text stays null.
    """

    @arrow_udf("string")
    def redact_pii(texts: pa.Array) -> pa.Array:
        return pa.array(
            (
                mask_spans(text, scan_text(text, min_score, always))
                for text in iter_values(texts)
            ),
            pa.string(),
        )

    return docs.withColumn(
        "text", when(isnotnull("text"), redact_pii(decodable("text")))
    )


def scan_text(
    text: str, min_score: float = MIN_SCORE, always: Collection[str] = BASE_KINDS
) -> list[tuple]:
    line_ranges = [
        (text.rfind("\n", 0, match.start()) + 1, match.end())
        for match in CANDIDATE_PATTERN.finditer(text)
    ]
    if not line_ranges:
        return []
    spans, covered = [], bytearray(len(text))
    for recognizer in RECOGNIZERS:
        for kind, start, end, score in recognizer.spans(text, line_ranges):
            if kind in always or score >= min_score and not all(covered[start:end]):
                spans.append((kind, start, end, score))
                covered[start:end] = b"\1" * (end - start)
    return spans


def mask_spans(text: str, spans: list[tuple]) -> str:
    parts, position = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])
