"""Synthetic labelled sentences for training the PII detector when no labelled data is available.

All numbers and addresses are randomly generated; none comes from real personal data.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.pii_candidates import (
    NEGATIVE_KEYWORDS,
    CONTEXT_KEYWORDS,
    extract_digits,
    passes_luhn,
)

# Each wildcard in a template is replaced by a random character from its alphabet.
WILDCARDS = {"#": string.digits, "?": string.ascii_lowercase, "&": "0123456789abcdef"}
# Template suffixes that request a valid or an invalid Luhn check digit.
RIGHT_CHECK, WRONG_CHECK = "=", "~"

# Strength of the cue before a value: a negative keyword, no cue, or a keyword for its PII kind.
COUNTER_CUE, NO_CUE, OWN_CUE, NEVER = range(4)

# Value templates by PII kind, keyed by the minimum cue strength at which they are labelled PII.
VALUE_TEMPLATES = {
    "email": {
        COUNTER_CUE: (
            "????? [at] ?????? [dot] com",
            "???.????(at)?????(dot)org",
            "????## {at} ????.?????.de",
            "?????? @ ???????.net",
            "????@?????[.]fr",
            "?????.##@????#.???????.com",
        ),
        NO_CUE: (
            "?????? at ??????? dot com",
            "?? at ?????? dot org",
            "????.??? AT ????? DOT co DOT uk",
        ),
        NEVER: (
            "????? at ??? dot ??????",
            "?????? @ #.##",
            "## @ ##.#",
            "???? @ ????.??????",
        ),
    },
    "ip": {
        COUNTER_CUE: (
            "2001:&&&:&&&&:&&&&:&&&&:&&&:&&&&:&&&&",
            "2a0#:&&&&:&&::#&",
            "fe80::&&&&:&&&:&&&&:&&&&",
            "2001:&&#::#",
            "1##[.]##[.]1##[.]#",
            "##.1##.##[.]1##",
            "#[.]#[.]##[.]#",
            "1##(.)#(.)#(.)##",
            "1##.##.#.1##",
            "##.#.#.#",
        ),
        NEVER: (
            "1#:3#:0#",
            "#:##:##",
            "&&:&&:&&:&&:&&:&&",
            "face::add",
            "3##.##.9##.#",
            "##.4##.1##.7##",
            "#.#.#.9##",
            "5##.#.#.##",
        ),
    },
    "card": {
        COUNTER_CUE: (
            "4### #### #### ###=",
            "5###-####-####-###=",
            "37## ###### ####=",
            "###############=",
            "34############=",
        ),
        NO_CUE: ("####.####.####.###=",),
        OWN_CUE: (
            "4###########=",
            "###############~",
            "#### #### #### ###~",
            "####-####-####-###~",
        ),
        NEVER: (
            "16##########~",
            "978#########~",
            "##################~",
            "201# 202# 202# 202~",
            "19## 19## 20## 20#~",
            "19##-19##-20##-20#~",
        ),
    },
    "phone": {
        COUNTER_CUE: (
            "(###) ###-####",
            "+1 (###) ###-####",
            "+1 ###-###-####",
            "+4# ## #### ####",
        ),
        NO_CUE: (
            "###-###-####",
            "###.###.####",
            "0# ## ## ## ##",
            "0#.##.##.##.##",
            "0## #### ####",
            "(0##) #### ####",
            "0### #######",
            "0## ######",
            "0##/#######",
            "004# ### #######",
        ),
        OWN_CUE: (
            "##########",
            "#######",
            "###-####",
            "### ### ####",
            "9## ### ###",
            "9## ## ## ##",
        ),
        NEVER: (
            "20##-0#-1#",
            "20##-1#-0# 1#:3#",
            "0#.0#.20##",
            "0#/1#/19##",
            "19##-20##",
            "20## 20## 20##",
            "(19##-20##)",
            "#.########",
            "0.#########",
            "+##.######",
            "-1##.#######",
            "###.######",
            "1# ### ### km",
            "$########",
            "# # # # # # # #",
            "1# 2# 3# 4# 5#",
            "??#########??",
            "1##.##.3##.9##",
        ),
    },
}
NEUTRAL_PREFIXES = ("", "see ", "it is ", "and then: ", "(", "one.\n", "room 12 ")
# A PII keyword followed by one of these is not a cue, as in "cell count" or "visa fees".
NON_PII_PREFIXES = (
    " count ",
    " fees: ",
    " sales were ",
    " volume of ",
    " users (",
    " size ",
)
CONNECTORS = (" ", ": ", " is ", " number ", " me on ")
SUFFIXES = (
    "",
    ".",
    ", thanks",
    " and so on",
    ")",
    "!! Yes",
    "\nNext",
    " 24 hours a day",
)


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 8000
) -> DataFrame:
    """Generate ``(text, spans)`` rows, each containing one PII value or one hard negative."""

    def choose(options: Column, *salt: Column) -> Column:
        return options[F.pmod(F.xxhash64("id", *salt), F.size(options)).cast("int")]

    def fill_wildcard(character: Column, index: Column) -> Column:
        replacements = (
            F.when(character == wildcard, choose(_split_literal(alphabet, ""), index))
            for wildcard, alphabet in WILDCARDS.items()
        )
        return F.coalesce(*replacements, character)

    def choose_literal(salt: str, options: tuple[str, ...]) -> Column:
        return choose(_split_literal("|".join(options), r"\|"), F.lit(salt))

    def has_expected_luhn_result(digit: Column) -> Column:
        return passes_luhn(
            extract_digits(F.concat("body", digit))
        ) == template.endswith(RIGHT_CHECK)

    template_specs = tuple(
        f"{kind};{min_strength};{template};{CONTEXT_KEYWORDS[kind]}"
        for kind, templates_by_strength in VALUE_TEMPLATES.items()
        for min_strength, templates in templates_by_strength.items()
        for template in templates
    )
    kind, min_strength, template, context_keywords = (
        F.col("form")[field] for field in range(4)
    )
    strength = F.col("id") % NEVER
    keywords = F.when(strength == COUNTER_CUE, NEGATIVE_KEYWORDS).otherwise(
        context_keywords
    )
    cue = F.concat(F.lit("So "), choose(F.split(keywords, " "), template))
    prefix = (
        F.when(strength != NO_CUE, F.concat(cue, choose_literal("link", CONNECTORS)))
        .when(
            F.col("id") % 2 == 0,
            F.concat(cue, choose_literal("subject", NON_PII_PREFIXES)),
        )
        .otherwise(choose_literal("lead", NEUTRAL_PREFIXES))
    )

    body_template = F.translate(template, RIGHT_CHECK + WRONG_CHECK, "")
    check_digits = F.filter(_split_literal(string.digits, ""), has_expected_luhn_result)
    value = F.concat(
        "body",
        F.when(body_template != template, choose(check_digits, kind)).otherwise(""),
    )
    start = F.length("lead")
    end = F.length("lead") + F.length(template)
    span = F.struct(kind.alias("kind"), start.alias("start"), end.alias("end"))
    return (
        spark.range(n_examples)
        .withColumn("form", F.split(choose_literal("form", template_specs), ";"))
        .withColumn(
            "body",
            F.array_join(F.transform(F.split(body_template, ""), fill_wildcard), ""),
        )
        .withColumn("lead", prefix)
        .select(
            F.concat("lead", value, choose_literal("trail", SUFFIXES)).alias("text"),
            F.array_compact(
                F.array(F.when(strength >= min_strength.cast("int"), span))
            ).alias("spans"),
        )
    )


def _split_literal(text: str, separator: str) -> Column:
    return F.split(F.lit(text), separator)
