"""Spans that are or may be personal data, and their features, as built-in expressions.

A span is a struct of ``kind``, ``start`` and ``end``, in code points from 0 with the end excluded,
and its ``value``. Patterns use possessive or bounded repeats, so they take linear time on any text.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from phrasecast.llm.columns import bind_once, prefix_scan

PII_KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")

TRIGGER_PATTERN = r"[0-9@(\[:]"
"""Every pattern here needs one of these characters."""

_CONTEXT_CHARS = 28
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


# Matches that pass their check are personal data without asking the model.
HIGH_CONFIDENCE_RULES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": (
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: F.forall(
            F.split(value, r"\."), lambda part: part.rlike(f"^{_OCTET_PATTERN}$")
        ),
    ),
    "card": (
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: F.length(_extract_digits(value)).between(13, 19)
        & F.call_function("luhn_check", _extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
}

# Generators with high recall. Their spans overlap, and many are dates, amounts or checksums.
CANDIDATE_PATTERNS = (
    (
        "email",
        r"(?<![\pL\pN._%+-])[\pL\pN._%+-]++ ?(?:@|[(\[]at[)\]]) ?[\pL\pN-]++"
        r"(?:(?:\.| ?[(\[]dot[)\]] ?)[\pL\pN-]++)++",
    ),
    ("ip", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])"),
    (
        "card",
        r"(?<!\w)(?:\d{13,19}|\d{4}(?:[ .-]\d{4}){3}|\d{4}[ .-]\d{6}[ .-]\d{5})(?!\w)",
    ),
    (
        "phone",
        r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)",
    ),
    (
        "phone",
        r"(?<![\w+])(?:\(\d{2,5}\) ?|\d{2,5}[ ./-]?)\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\w)",
    ),
    ("national_id", r"(?<![\w-])\d{3}[ -]?\d{2}[ -]?\d{4}(?![\w-])"),
    ("iban", r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?(?!\w)"),
    ("secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d)[\w+/-]{16,}+"),
)

# Words before a span that speak for each kind, or against all of them.
_CONTEXT_CUES = {
    "email": "mail|contact|write|reach",
    "ip": "ip|ipv6|host|address|client|server|from",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "call|phone|tel|telefon|telephone|mobile|cell|fax|dial|ring|hotline|landline|reach"
    "|sms|text me|(?:my|our|his|her) number",
    "national_id": "ssn|security|taxpayer|tin",
    "iban": "iban|account|bank|transfer|konto",
    "secret": "token|key|apikey|secret|password|passwd|bearer|auth",
}
_NON_PII_CUES = (
    "order|invoice|tracking|isbn|ean|sku|serial|part|ticket|reference|version|build|commit|sha|"
    "md|checksum|digest|timestamp|date|since|total|population|pages|price|revenue|sales|scores"
)
# What may stand between a cue and the value that it introduces, as in "call me on".
_CUE_CONNECTOR_PATTERN = r"(?:[^a-z0-9]|(?:address|at|her|him|id|is|me|no|number|on|them|to|us)(?![a-z]))*+\z"

_YEAR_PATTERN = r"(?:1[5-9]|20)\d\d"
_DATE_PATTERN = (
    rf"^(?:{_YEAR_PATTERN}[./-][01]?\d[./-][0-3]?\d\b|[0-3]?\d[./-][0-3]?\d[./-]{_YEAR_PATTERN}\b"
    rf"|{_YEAR_PATTERN}[01]\d[0-3]\d$|{_YEAR_PATTERN}(?:[ ./-]{_YEAR_PATTERN})++$|{_YEAR_PATTERN}[/-]\d\d$)"
)

_WORD_LIKE_PATTERN = "(?<![A-Z0-9])[A-Z]?[a-z]{3,}+|_[a-z]{1,2}+(?=_)"
# The first digits of the major payment cards, and the codes of the countries that issue IBANs.
_CARD_ISSUER_PATTERN = "^(?:2[2-7]|3[04-8]|4|5[0-8]|6)"
_IBAN_COUNTRIES = (
    "AD AE AL AT AZ BA BE BG BH BI BR BY CH CR CY CZ DE DJ DK DO EE EG ES FI FK FO FR GB GE GI GL "
    "GR GT HN HR HU IE IL IQ IS IT JO KW KZ LB LC LI LT LU LV LY MC MD ME MK MN MR MT MU NI NL NO "
    "OM PK PL PS PT QA RO RS RU SA SC SD SE SI SK SM SO ST SV TL TN TR UA VA VG XK YE"
).split()


def matches(text: Column, kind: str, pattern: str) -> Column:
    """The leftmost matches that do not overlap, as spans."""

    def located(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        strides = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(values, prefix_scan(strides, operator.add), span)
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    def span(value: Column, end: Column) -> Column:
        start = (end - F.length(value)).alias("start")
        return F.struct(
            F.lit(kind).alias("kind"), start, end.alias("end"), value.alias("value")
        )

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), located)


def find_high_confidence_spans(text: Column) -> Column:
    """The spans of ``CERTAIN``. A match that fails its check is dropped, not tried shorter."""

    def checked(kind: str) -> Column:
        pattern, is_valid = HIGH_CONFIDENCE_RULES[kind]
        return F.filter(
            matches(text, kind, pattern), lambda span: is_valid(span["value"])
        )

    return F.concat(*map(checked, HIGH_CONFIDENCE_RULES))


def find_candidate_spans(text: Column) -> Column:
    """The spans of all ``GENERATORS``, each with an array of ``features``."""

    def described(spans: Column) -> Column:
        def within(wide: Column) -> Column:
            return F.transform(
                spans,
                lambda x: x.withField("features", _extract_span_features(x, wide)),
            )

        return bind_once(encode_fixed_width(F.when(F.size(spans) > 0, text)), within)

    return bind_once(
        F.concat(*(matches(text, *generator) for generator in CANDIDATE_PATTERNS)),
        described,
    )


def encode_fixed_width(text: Column) -> Column:
    """A text with four bytes per code point, in which a span is found without reading up to it."""
    return F.encode(text, "UTF-32")


def between(wide: Column, start: Column, end: Column) -> Column:
    """A part of a ``fixed_width`` text, as a string."""
    part = F.substring(wide, 4 * start + 1, 4 * (end - start))
    # The leading space keeps the decoder from taking U+FEFF for a byte order mark.
    return F.substr(
        F.decode(F.concat(encode_fixed_width(F.lit(" ")), part), "UTF-32"), F.lit(2)
    )


def _extract_span_features(span: Column, wide: Column) -> Column:
    """Figures of a span's format and of its context."""
    value = span["value"]
    kind = span["kind"]
    start = span["start"]
    end = span["end"]
    before = between(wide, F.greatest(start - _CONTEXT_CHARS, F.lit(0)), start)
    after = between(wide, end, end + _CONTEXT_CHARS)

    def count(characters: str) -> Column:
        return F.regexp_count(value, F.lit(f"[{characters}]"))

    def figures(context: Column) -> Column:
        def cued(words: str, then: str = "") -> Column:
            return context[0].rlike(f"(?i)(?<![a-z])(?:{words})(?![a-z]){then}")

        def own_cue(then: str = "") -> Column:
            return F.coalesce(
                *[
                    F.when(kind == x, cued(words, then))
                    for x, words in _CONTEXT_CUES.items()
                ]
            )

        listed = [
            *(kind == name for name in PII_KINDS),
            F.length(value),
            *map(
                count, ("0-9", "A-Z", "a-z", "g-z", " ", ".", ":", "(", "/", "_", "-")
            ),
            count("0-9") / F.length(value),
            F.length(F.regexp_extract(value, "([0-9]++)", 1)),
            F.length(F.regexp_extract(F.reverse(value), "([0-9]++)", 1)),
            value.rlike("^[+(0]"),
            value.rlike(_DATE_PATTERN),
            value.rlike(r"^[1-9]\d{0,2}(?:[ .]\d{3})++$"),
            value.rlike(r"^[23fF]\p{XDigit}{3}:"),
            value.rlike(r"\pL\pL$"),
            value.rlike("^(?:AKIA|AIza|gh[pos]_|sk[-_]|xox[abp]-)"),
            value.contains("::"),
            value.rlike(_CARD_ISSUER_PATTERN),
            F.left(value, F.lit(2)).isin(_IBAN_COUNTRIES),
            # Quantities tend to be round, and names are made of syllables; random values are not.
            F.regexp_count(value, F.lit(r"[05]0\b")),
            F.length(F.regexp_replace(value, _WORD_LIKE_PATTERN, "")) / F.length(value),
            F.call_function("luhn_check", _extract_digits(value)),
            own_cue(),
            own_cue(_CUE_CONNECTOR_PATTERN),
            cued("password|passwd|passphrase", _CUE_CONNECTOR_PATTERN),
            cued(_NON_PII_CUES),
            context[0].rlike(r"""[=:] ?["']?\z"""),
            context[0].rlike(r"\d[.,/-]\z|\) ?\z"),
            context[1].rlike(r"^[.,:/-]\d"),
            context[0].rlike(r"\d \z") | context[1].rlike(r"^ \d"),
        ]
        return F.array(*[figure.cast("double") for figure in listed])

    return bind_once(F.array(before, after), figures)
