"""Generate candidate PII spans with format and context features.

Everything here is a row-level expression that runs in time linear in the text length for any
input: regex backtracking is bounded, and span offsets are computed without rescanning the text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from linemill.llm.columns import bind_once, exclusive_scan, sanitized_text

PII_KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 28

# Keywords that indicate each kind of PII, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": "email e-mail mail contact write kontakt courriel correo",
    "ip": "ip ipv6 host address server client login adresse servidor",
    "card": "card visa mastercard amex credit debit kreditkarte carte tarjeta",
    "phone": (
        "phone telephone tel call mobile cell fax dial hotline whatsapp "
        "telefon telefonnummer rufnummer handy téléphone tél portable teléfono móvil"
    ),
}
# Words allowed between a keyword and its value. Any other word breaks the association.
CONNECTOR_WORDS = (
    "number no nr is was me us him her them on at nummer ist unter numéro est au es al"
)
# Keywords that indicate a non-PII number or name.
NEGATIVE_KEYWORDS = (
    "order invoice isbn serial tracking sku version build ticket checksum total visit"
)
UNIT_WORDS = "km kg m s ms mb gb bytes eur usd euros dollars people times"
COMMON_TLDS = "com org net edu gov info io co uk de fr es it nl ch eu"
# Luhn values of the digits 0 to 9 when doubled, used for every second digit from the right.
LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from a string."""
    return F.regexp_replace(value, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    """Return whether a digit string has a valid Luhn check digit."""

    def luhn_term(digit: Column, index: Column) -> Column:
        number = F.ascii(digit) - ord("0")
        return F.when(index % 2 == 0, number).otherwise(
            F.get(F.lit(list(LUHN_DOUBLED_DIGITS)), number)
        )

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def _has_valid_octets(value: Column) -> Column:
    octets = F.regexp_extract_all(value, F.lit("[0-9]+"), 0)
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_valid_card(value: Column) -> Column:
    return F.length(extract_digits(value)).between(14, 19) & passes_luhn(
        extract_digits(value)
    )


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the leftmost non-overlapping matches of a regex.

    If ``is_valid`` is set, matches that pass are marked ``certain`` and the rest are dropped.
    Otherwise, every match is scored by the classifier.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] | None = None


_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]"
_OBFUSCATED_DOT = r" ?[\[({](?:dot|DOT|\.)[\])}] ?| dot | DOT "
_OBFUSCATED_AT = (
    rf" ?[\[({{](?:at|AT)[\])}}] ?| (?:at|AT) (?=[A-Za-z0-9.-]++(?:{_OBFUSCATED_DOT}))"
)

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++",
        lambda _: F.lit(True),
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", _is_valid_card),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(extract_digits(value)).between(10, 15),
    ),
    CandidateGenerator(
        "email",
        rf"(?<!{_LOCAL}){_LOCAL}++(?: ?@ ?|{_OBFUSCATED_AT}){_LABEL}++"
        rf"(?:(?:\.|{_OBFUSCATED_DOT}){_LABEL}++)++",
    ),
    CandidateGenerator("ip", r"(?<!\d)\d{1,3}(?:(?:\.|\[\.\]|\(\.\))\d{1,3}){3}(?!\d)"),
    CandidateGenerator(
        "ip", r"(?<![\w:])\p{XDigit}{0,4}+(?::\p{XDigit}{0,4}+){2,7}(?<!:)(?!\w)"
    ),
    CandidateGenerator(
        "card",
        r"(?<!\d)\d{4}(?:(?:[ .-]\d{4}){3}|[ .-]\d{6}[ .-]\d{4,5}|\d{9,15})(?!\d)",
    ),
    CandidateGenerator(
        "phone",
        r"(?<!\d)(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    ),
    CandidateGenerator(
        "phone", r"(?<!\d)(?:0\d(?:[ .]\d\d){4}|[6-9]\d\d(?: \d\d){3})(?!\d)"
    ),
    CandidateGenerator(
        "phone", r"(?<!\d)(?:\(0\d{2,4}\) ?|0\d{2,4}[ /-])\d{3,4}[ -]?\d{3,4}(?!\d)"
    ),
    CandidateGenerator(
        "phone", r"(?<!\d)(?:\+|\((?=\d{1,5}\)))?\d(?:[ ()./-]{0,2}\d){6,14}+(?!\d)"
    ),
)


def generate_candidates() -> Column:
    """Return an array of ``(kind, start, end, certain, features)`` for all candidates in ``text``."""

    def find_matches(
        text: Column, generator_id: int, generator: CandidateGenerator
    ) -> Column:
        def with_gaps(values: Column) -> Column:
            gaps = F.when(F.size(values) > 0, F.split(text, generator.pattern))
            generator_fields = F.lit(generator_id).alias("generator"), F.lit(
                generator.kind
            ).alias("kind")
            return F.struct(
                *generator_fields, values.alias("values"), gaps.alias("gaps")
            )

        return bind_once(
            F.regexp_extract_all(text, F.lit(generator.pattern), 0), with_gaps
        )

    def extract_candidates(text: Column) -> Column:
        could_match = (
            text.rlike(r"[0-9@:\[({]") | text.contains(" dot ") | text.contains(" DOT ")
        )
        results = F.array(
            *(find_matches(text, *entry) for entry in enumerate(CANDIDATE_GENERATORS))
        )
        located = F.transform(
            F.filter(results, lambda result: result["gaps"].isNotNull()),
            _locate_matches,
        )
        candidates = F.array_compact(F.transform(F.flatten(located), _build_candidate))
        return F.when(could_match, candidates).otherwise(F.array())

    return bind_once(sanitized_text(), extract_candidates)


def _locate_matches(found: Column) -> Column:
    """Add offsets and context to one generator's matches, using the gaps between them."""
    values, gaps = found["values"], found["gaps"]

    def build_match(gap_start: Column, i: Column) -> Column:
        return F.struct(
            found["generator"].alias("generator"),
            found["kind"].alias("kind"),
            (gap_start + F.length(gaps[i])).alias("start"),
            values[i].alias("value"),
            F.lower(F.right(gaps[i], F.lit(CONTEXT_CHARS))).alias("before"),
            F.lower(F.left(gaps[i + 1], F.lit(CONTEXT_CHARS))).alias("after"),
        )

    strides = F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value))
    return F.transform(exclusive_scan(strides, lambda a, b: a + b), build_match)


def _build_candidate(match: Column) -> Column:
    """Return the candidate for a located match, or null if it fails its generator's validation."""
    value, start = match["value"], match["start"]
    is_valid = F.coalesce(
        *(
            F.when(match["generator"] == generator_id, generator.is_valid(value))
            for generator_id, generator in enumerate(CANDIDATE_GENERATORS)
            if generator.is_valid
        )
    )

    def build_struct(valid: Column) -> Column:
        features = F.array(
            *(feature.cast("int") for feature in _extract_features(match))
        )
        candidate = F.struct(
            match["kind"].alias("kind"),
            start.alias("start"),
            (start + F.length(value)).alias("end"),
            valid.isNotNull().alias("certain"),
            F.when(valid.isNull(), features).alias("features"),
        )
        return F.when(valid.isNull() | valid, candidate)

    return bind_once(is_valid, build_struct)


def _extract_features(match: Column) -> list[Column]:
    value = match["value"]
    before = match["before"]
    after = match["after"]
    n_digits = F.length(extract_digits(value))

    def has_context_keyword(followed_by: str) -> Column:
        patterns = {
            kind: _any_word_pattern(CONTEXT_KEYWORDS[kind]) + followed_by
            for kind in PII_KINDS
        }
        checks = (
            F.when(match["kind"] == kind, before.rlike(patterns[kind]))
            for kind in PII_KINDS
        )
        return F.coalesce(*checks)

    return [
        match["generator"],
        F.length(value),
        n_digits,
        *(
            F.regexp_count(value, F.lit(pattern))
            for pattern in ("[0-9]+", " ", r"\.", "-", ":", "/")
        ),
        F.length(F.regexp_extract(value, "[0-9]+", 0)),
        F.length(F.regexp_extract(F.reverse(value), "[0-9]+", 0)),
        n_digits.between(13, 19) & passes_luhn(extract_digits(value)),
        _has_valid_octets(value),
        value.startswith("+"),
        value.rlike(r"^\(?0"),
        value.rlike(r"[@\[({]"),
        value.contains("::"),
        value.rlike(
            r"\b(?:19|20)\d\d[-./]\d\d[-./]\d\d\b|\b\d\d?[-./]\d\d?[-./](?:19|20)\d\d\b"
        ),
        F.lower(value).rlike(_any_word_pattern(COMMON_TLDS) + "$"),
        value.rlike(r"^(?:(?:19|20)\d\d(?:\D+|$))+$"),
        has_context_keyword(""),
        has_context_keyword(rf"(?:\P{{L}}|{_any_word_pattern(CONNECTOR_WORDS)})*+\z"),
        before.rlike(_any_word_pattern(NEGATIVE_KEYWORDS)),
        before.rlike(r"[\w$€£#/=-]\z"),
        before.rlike(r"[0-9][ ()./-]{1,2}\z"),
        after.rlike(r"^(?:\w|[-./:,][0-9])"),
        after.rlike(f"^ ?(?:[%$€£]|{_any_word_pattern(UNIT_WORDS)})"),
    ]


def _any_word_pattern(words: str) -> str:
    return rf"(?<!\p{{L}})(?:{'|'.join(words.split())})(?!\p{{L}})"
