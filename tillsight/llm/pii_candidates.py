"""PII candidate generation and feature extraction as Spark expressions.

Patterns use possessive quantifiers and leading boundary assertions, so that very long runs of letters or digits are
matched in linear time without overflowing the stack.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.llm.columns import let, prefix_scan

CONTEXT_CHARACTERS = 32
MAX_FEATURE_VALUE = 100

# Keywords preceding a value that indicate personal data, a credential, or a non-sensitive reference.
PERSONAL_CUES = (
    *(
        "call",
        "phone",
        "tel",
        "mobile",
        "fax",
        "contact",
        "mail",
        "email",
        "write",
        "reach",
        "ssn",
        "social security",
    ),
    *("passport", "born", "birth", "iban", "account", "card", "address", "device"),
    *("telefon", "geboren", "konto", "téléphone", "compte", "teléfono", "cuenta"),
)
SECRET_CUES = (
    "password",
    "passwd",
    "pwd",
    "passphrase",
    "secret",
    "bearer",
    "passwort",
    "passe",
    "contraseña",
)
# Keywords that are as common in ordinary source code as they are before a credential.
AMBIGUOUS_CUES = ("token", "key", "auth")
NEUTRAL_CUES = (
    *(
        "order",
        "invoice",
        "version",
        "build",
        "isbn",
        "sku",
        "item",
        "ticket",
        "page",
        "pages",
        "total",
        "price",
    ),
    *(
        "commit",
        "checksum",
        "sha",
        "md5",
        "hash",
        "published",
        "updated",
        "request",
        "serial",
        "score",
    ),
)
# Units and currencies that follow a quantity, and the API key prefixes of widely used services.
UNITS = (
    "kg",
    "km",
    "mb",
    "gb",
    "ms",
    "eur",
    "usd",
    "euros",
    "dollars",
    "units",
    "people",
    "bytes",
    "am",
    "pm",
)
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "sk-", "sk_", "xox", "eyJ")


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_card_number(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    def is_valid(digits: Column) -> Column:
        terms = F.transform(
            F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), luhn_term
        )
        checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.when(F.length(digits).between(13, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), is_valid)


class CandidateGenerator(NamedTuple):
    """Generates the leftmost non-overlapping matches of ``pattern`` in texts that pass the cheap ``hint`` prefilter.

    If a ``certain`` validator is set, matches that pass it are treated as PII without consulting the model, and the
    rest are dropped. Otherwise, every match is a candidate for the model to score.
    """

    kind: str
    hint: str
    pattern: str
    certain: Callable[[Column], Column] | None = None


GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    CandidateGenerator(
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: F.forall(
            F.split(value, r"\."), lambda octet: octet.cast("double") <= 255
        ),
    ),
    CandidateGenerator("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
    CandidateGenerator(
        "mailbox",
        r"[\[( ](?:at|@)[\]) ]",
        r"(?<![\w.+-])[\w.+-]++(?: ?[\[(]at[\])] ?| at | @ )[\w-]++(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]++)++",
    ),
    CandidateGenerator(
        "number", "[0-9]", r"(?<!\w)\(?[0-9](?:(?:[ ./-]|\) ?| \()?[0-9]){5,}+"
    ),
    CandidateGenerator(
        "account",
        "[0-9]",
        r"\b[A-Z]{1,2}[0-9]{2}(?: ?[A-Z0-9]{4}){1,7}(?: ?[0-9]{1,3})?\b",
    ),
    CandidateGenerator(
        "device",
        "[=:]",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
    ),
    CandidateGenerator(
        "secret",
        r"[0-9A-Z](?<=[0-9]|[\w+-][A-Z])",
        r"(?<![\w+-])(?=.[a-z_+-]*+[A-Z0-9])[\w+-]{16,}+",
    ),
    CandidateGenerator("secret", "[=:]", r"(?<=[=:] ?[\"']?)[^\s\"'=:,;]{6,}+"),
)
KINDS = tuple(dict.fromkeys(generator.kind for generator in GENERATORS))
CERTAIN_KINDS = tuple(generator.kind for generator in GENERATORS if generator.certain)


def find_matches(text: Column, generator_index: int) -> Column:
    """Return a generator's matches as structs of ``generator``, ``start``, ``end``, ``value``, ``before``, ``after``.

    Offsets are in code points. Spark does not return match offsets, so they are computed as a prefix sum of the match
    and gap lengths. The ``before`` and ``after`` context never extends into a neighbouring match.
    """
    pattern = GENERATORS[generator_index].pattern

    def build_matches(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(segment_lengths, lambda a, b: a + b),
            lambda end, i: F.struct(
                F.lit(generator_index).alias("generator"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARACTERS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    values = F.regexp_extract_all(text, F.lit(pattern), 0)
    return let(
        F.struct(values.alias("values"), F.split(text, pattern).alias("gaps")),
        build_matches,
    )


def features(match: Column) -> Column:
    """Return a feature vector of small integers describing a match's format and surrounding context."""
    value = match["value"]
    before = match["before"]
    after = match["after"]

    def has_cue(words: tuple[str, ...]) -> Column:
        return before.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words)})(?:\P{{L}}+\p{{L}}+){{0,2}}\P{{L}}*$"
        )

    char_patterns = (
        "[0-9]",
        "[A-Z]",
        "[a-z]",
        "(?i)[aeiou]",
        r"\.",
        "-",
        " ",
        ":",
        "/",
        "_",
        "[0-9]+",
        "[!@#$%&*?]",
    )
    transition_patterns = (
        "[0-9][A-Za-z]|[A-Za-z][0-9]",
        "[a-z][A-Z]",
        "[aeiou][a-z]",
        r"[(\[{<`]",
        r"[^\x00-\x7F]",
    )
    format_patterns = (
        r"^\(",
        "^0",
        "^[0-9a-fA-F:-]+$",
        r"^(?:[0-9]{4}[./-][0-9]{2}[./-][0-9]{2}|[0-9]{2}[./-][0-9]{2}[./-][0-9]{4})\b",
        f"^(?:{'|'.join(KEY_PREFIXES)})",
        # A source code identifier: words in camel case or joined by underscores, dots or hyphens.
        r"^[_*]*+(?:(?:[A-Z]{0,4}+[a-z]{2,}+|[A-Z]{2,9}+(?![A-Za-z]))[0-9]{0,3}+[._-]*+){2,}+[()\[\]]*+$",
    )
    format_features = [
        match["generator"],
        F.length(value),
        *(
            F.regexp_count(value, F.lit(pattern))
            for pattern in (*char_patterns, *transition_patterns)
        ),
        *(
            F.length(F.regexp_extract(string, "[0-9]+", 0))
            for string in (value, F.reverse(value))
        ),
        *(value.rlike(format_pattern) for format_pattern in format_patterns),
    ]
    context_features = [
        *map(has_cue, (PERSONAL_CUES, SECRET_CUES, AMBIGUOUS_CUES, NEUTRAL_CUES)),
        before.rlike("[=:] ?[\"']?$"),
        before.rlike("[$€£#/] ?$"),
        after.rlike(rf"(?i)^ ?(?:[%€]|(?:{'|'.join(UNITS)})\b)"),
        after.rlike(r"^(?:[/(]|\.\w)"),
    ]
    feature_vector = F.array(
        *(feature.cast("int") for feature in (*format_features, *context_features))
    )
    return F.transform(feature_vector, lambda x: F.least(x, F.lit(MAX_FEATURE_VALUE)))
