"""Column expressions for stock codes, descriptions and customer ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"

# Colour, shade, season, size and gender words that distinguish variants of the same product.
MODIFIER_WORDS = tuple("""
    RED BLUE GREEN YELLOW PINK WHITE BLACK PURPLE ORANGE BROWN GREY GRAY SILVER GOLD BRONZE COPPER ROSE
    LAVENDER PEACH SUMMER SPRING AUTUMN WINTER PASTEL IVORY LIGHT DARK LT DK
    SMALL MEDIUM LARGE MINI BIG SET S M L BOYS GIRLS BOY GIRL
    """.split())


def extend_modifier_words(extra: Sequence[str]) -> tuple[str, ...]:
    """Return the default modifiers plus ``extra``, upper-cased. Each must be a single word, or it could never match."""
    if isinstance(extra, str) or not all(
        isinstance(word, str) and word.replace("_", "").isalnum() for word in extra
    ):
        raise ValueError(f"Modifiers must be a list of single words, not {extra!r}")
    return (*MODIFIER_WORDS, *(word.upper() for word in extra))


def strip_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s+\z", "")


def fill_unknown(text: Column | str) -> Column:
    """Replace nulls with ``UNKNOWN``."""
    return F.coalesce(text, F.lit(UNKNOWN))


def clean_item(text: Column | str) -> Column:
    """Trim Unicode whitespace from a code or description and replace nulls with ``UNKNOWN``."""
    return fill_unknown(strip_whitespace(text))


def product_label(code: Column | str, description: Column | str) -> Column:
    """Build the ``code - description`` product label used in reports."""
    return F.concat_ws(" - ", fill_unknown(code), fill_unknown(description))


def code_stem(code: Column | str) -> Column:
    """Upper-case a stock code and remove its one- or two-letter variant suffix."""
    return F.regexp_replace(F.upper(code), r"\A([A-Z0-9]+?)[A-Z]{1,2}\z", "$1")


def base_words(
    description: Column | str, modifier_words: Sequence[str] = MODIFIER_WORDS
) -> Column:
    """Return a sorted array of the description's distinct upper-cased words, excluding modifiers."""
    words = F.regexp_extract_all(F.upper(description), F.lit(r"[\p{L}\p{N}_]+"), 0)
    return F.sort_array(
        F.array_except(words, F.lit(list(modifier_words)).cast("array<string>"))
    )


def rfm_code(*scores: Column | str) -> Column:
    """Concatenate the recency, frequency and monetary scores into a three-digit code, such as ``545``."""
    return F.concat_ws("", *scores)


def to_staging_customer_id(customer_id: Column | str) -> Column:
    """Format a dimension table's customer id as a float string, matching the source feed."""
    return F.concat(customer_id, F.lit(".0"))


def normalise_customer_id(staged_id: Column | str) -> Column:
    """Trim a staged customer id and remove any trailing ``.0``. Return null for an anonymous sale."""
    return F.nullif(F.regexp_replace(F.trim(staged_id), r"\.0\z", ""), F.lit(""))
