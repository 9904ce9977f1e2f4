"""Synthetic annotated sentences for training a span model when no labelled text is available.

In a format string, ``#`` is a digit, ``^`` an uppercase letter, ``~`` a lowercase letter, ``%`` a hexadecimal digit,
``&`` a Base32 character, ``*`` any letter or digit, ``+`` a consonant and ``|`` a vowel. All values are generated by
hashing, so none comes from a real person. Sentences can be embedded in text from a corpus for realistic context.
"""

from __future__ import annotations

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.ranking import top_n_rows

ALPHABETS = {
    "#": digits,
    "^": ascii_uppercase,
    "~": ascii_lowercase,
    "%": digits + "abcdef",
    "&": ascii_uppercase + "234567",
    "*": ascii_letters + digits,
    "+": "bcdfglmnprstv",
    "|": "aeiou",
}
# Six plain words to use as leading and trailing context. They cannot be any kind of PII that the generators match.
PLAIN_WORDS_PATTERN = r"(?<!\S)(?:\p{L}\p{Ll}{0,14}+[.,]?\s){6}"


class TemplateFamily(NamedTuple):
    """Value formats (``shapes``) and the sentence templates (``frames``) whose ``{}`` placeholder they fill."""

    personal: bool
    shapes: tuple[str, ...]
    frames: tuple[str, ...]


_GENERIC_TEMPLATES = (
    "{}",
    "and so {} was there",
    "{}, they said",
    "see {}.",
    "und dann {} oder",
)
_PHONE_FORMATS = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0### #######",
    "0# ## ## ## ##",
    "0## #### ####",
)
_DIGIT_SEQUENCE_FORMATS = (
    "######",
    "########",
    "#########",
    "##########",
    "#############",
    "################",
    "####-######",
)
_DATE_FORMATS = ("19##-0#-1#", "20##-0#-2#", "1#.0#.19##", "0#/2#/20##")
_DIGEST_FORMATS = (
    "%" * 16,
    "%" * 20,
    "%" * 32,
    "%" * 40,
    "%" * 64,
    "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
)
_REFERENCE_CODE_FORMATS = ("^########", "^^######", "^^##&&&&")
_SECRET_TEMPLATES = (
    "password={}",
    "the password: {} works",
    'token = "{}"',
    "api_key={}",
    "secret: '{}'",
    "pwd={};",
)
_SETTING_TEMPLATES = (
    "colour={}",
    'name = "{}"',
    "Note: {} is next",
    "mode: {}",
    "as follows: {} and so on",
)
_CLASS_NAME_FORMATS = (
    "^|+|^|+|+|+^++|+",
    "^|++|+^|++^|+|++|+",
    "^^^^|++|++|+^++|+",
    "+|+^|++|+^|+^|+|+|",
    "^|+|##^|++|+^|+|+",
)
_IDENTIFIER_FORMATS = (
    "+|++|+|+_|+",
    "+|+_+|++|+_+|+|+|",
    "__+|++|+__",
    "+|++.+|+|_+|+",
    "+|++|+",
    "^|+|+|",
    "+|+_+|+|+#",
    "^^^_^^",
)
_CODE_SNIPPET_FORMATS = (
    "+|++|+(+)",
    "+|+.+|++()",
    "^|++|+(+|+)",
    "+|+[+|+]",
    "[+|++|+",
    "<+|++|+>",
    "{+|+|+}",
    "(+|+|+)",
    "“+|+|+”",
)
_LONG_CODE_SNIPPET_FORMATS = (
    *(
        "+|+|(+).__+|++__[+|+]",
        "{+|+.+|+|+|+[+]!+}",
        "^|++|+^|+|(+|++|+_+|+|)",
        "+|+|+.^|+|+^|++|+.+|+_+|+|+()",
    ),
    *(
        "+|++|+_+|+|+_+|+|+|_+|++|+",
        "//+++.+|++|+.+|+/+|+|/#.#/+|+|+-+|+.++++",
        "^^^^^^_^^^_^^^^^^^^_^^^^",
        "-" * 30,
    ),
)
_CODE_TEMPLATES = (
    *(
        "except {}:",
        'raises "{}" if',
        "x = {}",
        "return {}",
        "class {}(",
        "sorted(rows, key={})",
        "use {}() to",
    ),
    *(
        "foreign key: {}",
        "sort key = {}",
        "next token: {}",
        "token = {}",
        "type: {}",
        "value={},",
    ),
    *(
        "then call {} again",
        "the call: {}",
        "contact: {}",
        "write {} here",
        "device={}",
    ),
)

TEMPLATE_FAMILIES = (
    TemplateFamily(
        True,
        _PHONE_FORMATS,
        (
            *_GENERIC_TEMPLATES,
            "call me on {} today",
            "Tel: {}",
            "phone {}",
            "Telefon {}",
            "fax {}.",
        ),
    ),
    TemplateFamily(
        True,
        ("###-##-####",),
        (*_GENERIC_TEMPLATES, "SSN {}", "social security number {}."),
    ),
    TemplateFamily(
        True,
        _DIGIT_SEQUENCE_FORMATS + _REFERENCE_CODE_FORMATS,
        (
            "passport no. {}",
            "account number {} at",
            "card {}",
            "mobile: {}",
            "Konto {}",
        ),
    ),
    TemplateFamily(
        True, _DATE_FORMATS, ("born on {} in", "date of birth: {}", "geboren am {}")
    ),
    TemplateFamily(
        True,
        ("^^## #### #### #### #### ##", "^^" + "#" * 20, "^^## ^^^^ #### #### #### ##"),
        (*_GENERIC_TEMPLATES, "IBAN {}"),
    ),
    TemplateFamily(
        True,
        (
            "2001:db8:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
            "2001:db8::%%%%:%%%",
            "%%:%%:%%:%%:%%:%%",
        ),
        _GENERIC_TEMPLATES,
    ),
    TemplateFamily(
        True,
        (
            "~~~~ [at] ~~~~~~ [dot] ~~~",
            "~~~.~~~~(at)~~~~~.~~",
            "~~~~~## at ~~~~ dot ~~~",
            "~~~~~ @ ~~~~~~.~~~",
        ),
        (*_GENERIC_TEMPLATES, "write to {} soon", "email: {}"),
    ),
    TemplateFamily(
        True,
        ("~~~~~ at ~~~~~~~.~~~", "~~~.~~~~ at ~~~~~.~~"),
        ("write to {} soon", "email: {}", "contact {}"),
    ),
    TemplateFamily(
        True,
        ("AKIA" + "&" * 16, "AKIA" + "^" * 16, "ghp_" + "*" * 36, "sk-" + "*" * 32),
        _GENERIC_TEMPLATES + _SECRET_TEMPLATES,
    ),
    TemplateFamily(
        True,
        (*_DIGEST_FORMATS, "*" * 24, "*" * 40),
        (*_SECRET_TEMPLATES, "Bearer {}", "the key is {} now"),
    ),
    TemplateFamily(True, ("*" * 8, "*" * 12, "^~~~~~##!"), _SECRET_TEMPLATES),
    TemplateFamily(
        True,
        ("~~~~~~#", "~~~~~~~~", "+|++|+#", "^+#|+#+|+"),
        ("password={}", "my password: {} works", "pwd={};"),
    ),
    TemplateFamily(
        False,
        _DIGIT_SEQUENCE_FORMATS + _REFERENCE_CODE_FORMATS,
        (
            *_GENERIC_TEMPLATES,
            "order {} has shipped",
            "invoice #{}",
            "SKU: {}",
            "{} bytes",
            "/{}/",
        ),
    ),
    TemplateFamily(
        False, _PHONE_FORMATS[1:3], ("order {} has shipped", "serial {}", "ticket {}.")
    ),
    TemplateFamily(
        False,
        (*_DATE_FORMATS, "19##-20##", "1#:##:##", "20##-0#-1# 1#:##:##"),
        (*_GENERIC_TEMPLATES, "published {}", "updated: {}"),
    ),
    TemplateFamily(
        False,
        ("#####.##", "# ### ###", "#.######", "###.###.###"),
        (*_GENERIC_TEMPLATES, "${}", "{} EUR", "total: {}"),
    ),
    TemplateFamily(
        False,
        ("#.##.####", "##.#.###.####", "9##.###.###.9##", "978-#-###-#####-#"),
        (*_GENERIC_TEMPLATES, "version {}"),
    ),
    TemplateFamily(
        False,
        ("###-###", "# # # # # # #", "1# 2# 3# 4#", "19## 19## 20##", "#" * 30),
        (*_GENERIC_TEMPLATES, "pages {}"),
    ),
    TemplateFamily(
        False,
        ("0## ####", "0# ## ##", "0#####", "0###-###"),
        (*_GENERIC_TEMPLATES, "pages {}"),
    ),
    TemplateFamily(
        False,
        _DIGEST_FORMATS,
        (*_GENERIC_TEMPLATES, "commit {}", "checksum: {}", "sha={}", "/files/{}.png"),
    ),
    TemplateFamily(
        False,
        ("^" * 16, "^" * 20, "^" * 26, "^^" + "~" * 16, "^" * 17 + "!!"),
        (*_GENERIC_TEMPLATES, *_SETTING_TEMPLATES),
    ),
    TemplateFamily(
        False,
        (
            "^~~~~^~~~~~^~~~~~~",
            "^^^_^^^^^^_^^^^^^^",
            "~~~~~-~~~~~~-20##",
            "~~~~_~~~~~~_~~~#",
        ),
        _GENERIC_TEMPLATES,
    ),
    TemplateFamily(
        False,
        (
            "~~~~~~",
            "^~~~~~~~~",
            "~~~~~~~~~~~~.",
            "//~~~~~.~~~/~~~~",
            "~~~~~##",
            "%%%%%%",
        ),
        _SETTING_TEMPLATES,
    ),
    TemplateFamily(
        False,
        ("~~~~ at ~~~~~~.~~~", "~~~~~~~ at #.##", "## @ #.##", "~~~~~ at ~~~.~~~~~"),
        _GENERIC_TEMPLATES,
    ),
    TemplateFamily(False, _CLASS_NAME_FORMATS, (*_GENERIC_TEMPLATES, *_CODE_TEMPLATES)),
    TemplateFamily(
        False, _LONG_CODE_SNIPPET_FORMATS, (*_SETTING_TEMPLATES, *_CODE_TEMPLATES)
    ),
    TemplateFamily(False, _IDENTIFIER_FORMATS, (*_SETTING_TEMPLATES, *_CODE_TEMPLATES)),
    TemplateFamily(
        False,
        (
            *_CODE_SNIPPET_FORMATS,
            "0x%%%%%%%%",
            "-#.####",
            "#_###_###",
            "######",
            "#.##e-##",
        ),
        _CODE_TEMPLATES,
    ),
)


def _choose_by_hash(options: Column, *seeds: Column | str) -> Column:
    return options[F.pmod(F.xxhash64("id", *seeds), F.size(options)).cast("int")]


def _sample_contexts(docs: DataFrame, count: int) -> DataFrame:
    """Sample up to ``count`` plain-word snippets from distinct texts, each split into ``lead`` and ``trail``."""
    fraction = min(1.0, 2 * count / max(docs.count(), 1))
    sampled_df = docs.select("text", F.xxhash64("text").alias("id")).filter(
        F.abs(F.col("id") / 2.0**63) <= fraction
    )
    snippets_df = sampled_df.select(
        "id", F.regexp_extract_all("text", F.lit(PLAIN_WORDS_PATTERN), 0).alias("runs")
    ).filter("size(runs) > 0")
    words_df = snippets_df.select(
        "id", F.split(_choose_by_hash(F.col("runs")), r"(?<=\s)").alias("words")
    ).distinct()
    return top_n_rows(words_df, ["id"], count, "number").select(
        "number",
        F.array_join(F.slice("words", 1, 4), "").alias("lead"),
        F.concat(F.lit(" "), F.array_join(F.slice("words", 5, 2), "")).alias("trail"),
    )


def generate_synthetic_examples(
    spark: SparkSession, count: int, docs: DataFrame | None = None
) -> DataFrame:
    """Generate ``count`` rows of ``text``, its PII ``spans`` (empty for negatives) and its template as ``wording``.

    If ``docs`` is given, up to half of the sentences are embedded in context, each sampled from a different document.
    """
    families = F.array(
        *(
            F.struct(
                *(
                    F.lit(list(field) if isinstance(field, tuple) else field)
                    for field in family
                )
            )
            for family in TEMPLATE_FAMILIES
        )
    ).cast(
        "array<struct<personal: boolean, shapes: array<string>, frames: array<string>>>"
    )
    alphabets = F.map_from_arrays(
        F.lit(list(ALPHABETS)), F.lit(list(ALPHABETS.values()))
    )

    def generate_char(symbol: Column, position: Column) -> Column:
        return _choose_by_hash(
            F.split(F.coalesce(F.try_element_at(alphabets, symbol), symbol), ""),
            position,
        )

    df = spark.range(count).select("id", _choose_by_hash(families).alias("family"))
    if docs is None:
        df = df.withColumns({"lead": F.lit(""), "trail": F.lit("")})
    else:
        df = df.join(
            F.broadcast(_sample_contexts(docs, count // 2)),
            F.col("id") == F.col("number"),
            "left",
        )
    value_format, template = (
        _choose_by_hash(F.col(f"family.{field}s"), F.lit(field))
        for field in ("shape", "frame")
    )
    examples_df = df.withColumn("wording", template).select(
        *("family.personal", "wording"),
        F.concat_ws("", "lead", F.substring_index("wording", "{}", 1)).alias("before"),
        F.array_join(F.transform(F.split(value_format, ""), generate_char), "").alias(
            "value"
        ),
        F.concat_ws("", F.substring_index("wording", "{}", -1), "trail").alias("after"),
    )
    start = F.length("before")
    span = F.struct(start.alias("start"), (start + F.length("value")).alias("end"))
    spans = F.array_compact(F.array(F.when(F.col("personal"), span)))
    return examples_df.select(
        F.concat("before", "value", "after").alias("text"),
        spans.alias("spans"),
        "wording",
    )
