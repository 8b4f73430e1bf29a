"""Synthetic labelled sentences for bootstrapping a detector when a corpus has no annotations.

Values are generated randomly from masks, so no real PII is used. Each value follows a cue for its PII kind,
a cue for a non-PII number, or neutral filler text.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm.pii import formats
from lanewise.llm.pii.features import NEGATIVE_CUES, CUES

# Character sets for mask placeholders. "?" is a Luhn check digit, and "!" is the two check digits of an IBAN.
LETTERS = "abcdefghijklmnopqrstuvwxyz"
DIGITS = "0123456789"
ALPHABETS = {
    "#": DIGITS,
    "~": LETTERS,
    "^": LETTERS.upper() + DIGITS[2:8],
    "%": DIGITS + "abcdef",
    "&": DIGITS + "ABCDEF",
    "*": LETTERS + LETTERS.upper() + DIGITS,
}

# Context levels, ordered by increasing evidence of PII. No generated context reaches NEVER.
COUNTER_CUE, NEUTRAL, CUE, NEVER = range(4)

# Generated with both valid and random check digits, so only the checksum distinguishes the two variants.
CARD_MASKS = (
    "4##############?|5### #### #### ###?|4###.####.####.###?|6###-####-####-###?"
)
IBAN_MASKS = "DE!##################|ES! #### #### #### #### ####|FR! #### #### #### #### #### ###|GB! ^^^^ #### #### #### ##"

# Each entry is (PII kind, minimum context level for a positive label, "|"-separated masks).
MASKS = (
    (
        "email",
        COUNTER_CUE,
        "~~~~.~~~~~ [at] ~~~~~~ [dot] org|~~~~~##(at)~~~~~~~.com|~~~ (AT) ~~~~ (DOT) net",
    ),
    (
        "ip",
        NEUTRAL,
        "2001:db8:%%%%:%%:%%%:%%%%:%%%:%%%%|2001:db8::%%%%:%%%|fe80::%%%%:%%%%:%%%%:%%%%",
    ),
    ("ip", NEVER, "1#:3#:4#|#:0#:1#|#.#.3###.#|9##.##.4##.##"),
    ("card", NEUTRAL, CARD_MASKS),
    ("card", CUE, CARD_MASKS.replace("?", "#") + "|################"),
    (
        "card",
        NEVER,
        "20##-0#-1#|19##-19##|#####|######|## ###|#######|978-#-###-#####-#|# ### ###",
    ),
    (
        "phone",
        NEUTRAL,
        "(###) 555-####|+1 (###) 555-####|###-555-####|###.555.####|+1 ### 555 ####",
    ),
    ("phone", NEUTRAL, "0# ## ## ## ##|0## #### ####|0###/#######"),
    ("phone", CUE, "###555####|0#########|0## ######|0##########"),
    ("phone", NEVER, "0#.0#.20##|0#/1#/19##|0#-0#-20##"),
    ("national_id", NEUTRAL, "###-##-####"),
    ("national_id", CUE, "#########|### ## ####"),
    ("iban", COUNTER_CUE, IBAN_MASKS),
    ("iban", CUE, IBAN_MASKS.replace("!", "##")),
    ("iban", NEVER, "XS##########|RR##^^^^####"),
    (
        "secret",
        COUNTER_CUE,
        f"AKIA{'^' * 16}|ghp_{'*' * 36}|sk-{'*' * 32}|AIza{'*' * 35}|xoxb-{'#' * 11}-{'*' * 24}",
    ),
    (
        "secret",
        CUE,
        f"{'%' * 40}|{'&' * 40}|{'%' * 32}|{'%' * 64}|#{'*' * 19}|{'*' * 39}#",
    ),
    (
        "secret",
        NEVER,
        "~~~~~~~~-~~~~~-20##|~~~~/~~~~~~/~~~~#|~~~~~_~~~~~~~_v#|~~~~~~~~~~~~~~~##",
    ),
)
OPENINGS = (
    "",
    "We noted that ",
    "Wie besprochen, ",
    "Voici la suite. ",
    "Como siempre: ",
    "# ",
    "AND THEN!! ",
    "a | ",
)
FILLERS = (
    "it was",
    "see also",
    "und dann",
    "avec",
    "por lo tanto",
    "value",
    "the",
    "of it.",
)
SEPARATORS = (" ", " ", " ", ": ", " = ", "=", ' = "', " is ", " no. ", "\n")
ENDINGS = (
    "",
    ".",
    ", and so on.",
    " for now",
    '" then',
    " und mehr.",
    "\nNext line",
    "!! MORE",
    " | b",
    " 12 times",
)


def _pseudorandom_index(size: Column | int, *salt: Column | str) -> Column:
    return F.pmod(F.xxhash64("id", *map(F.lit, salt)), size).cast("int")


def _pseudorandom_choice(options: Sequence[str], salt: str) -> Column:
    return F.lit(list(options))[_pseudorandom_index(len(options), salt)]


def _fill_mask(mask: Column) -> Column:
    alphabets = F.create_map(
        *(F.lit(text) for entry in ALPHABETS.items() for text in entry)
    )

    def fill_placeholder(symbol: Column, position: Column) -> Column:
        alphabet = F.coalesce(alphabets[symbol], symbol)
        return F.substring(
            alphabet, 1 + _pseudorandom_index(F.length(alphabet), position), 1
        )

    return F.array_join(F.transform(F.split(mask, ""), fill_placeholder), "")


def _with_check_digits(
    value: Column, placeholder: str, width: int, is_valid: Callable[[Column], Column]
) -> Column:
    check_digits = F.transform(
        F.sequence(F.lit(0), F.lit(10**width - 1)),
        lambda n: F.lpad(n.cast("string"), width, "0"),
    )
    variants = F.transform(
        check_digits, lambda digits: F.replace(value, F.lit(placeholder), digits)
    )
    return F.when(
        value.contains(placeholder), F.get(F.filter(variants, is_valid), 0)
    ).otherwise(value)


def generate_synthetic_examples(spark: SparkSession, n_rows: int = 12_000) -> DataFrame:
    """Generate `n_rows` rows of `(text, spans)`, where `spans` holds the `(kind, start, end)` of any PII."""
    templates = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.lit(min_context).alias("needed"),
            _pseudorandom_choice(masks.split("|"), "mask").alias("mask"),
        )
        for kind, min_context, masks in MASKS
    ]
    df = spark.range(n_rows).select(
        "id",
        F.inline(
            F.array(F.array(*templates)[_pseudorandom_index(len(templates), "form")])
        ),
    )
    df = df.withColumns(
        {
            "value": _fill_mask(F.col("mask")),
            "context": _pseudorandom_index(NEVER, "context"),
        }
    )
    df = df.withColumn(
        "value", _with_check_digits(F.col("value"), "?", 1, formats.is_card_number)
    )
    df = df.withColumn(
        "value", _with_check_digits(F.col("value"), "!", 2, formats.is_iban)
    )

    cue = F.coalesce(
        *(
            F.when(F.col("kind") == kind, _pseudorandom_choice(cues, "cue"))
            for kind, cues in CUES.items()
        )
    )
    context_phrase = F.array(
        _pseudorandom_choice(NEGATIVE_CUES, "cue"),
        _pseudorandom_choice(FILLERS, "cue"),
        cue,
    )[F.col("context")]
    df = df.withColumn(
        "before",
        F.concat(
            _pseudorandom_choice(OPENINGS, "opening"),
            context_phrase,
            _pseudorandom_choice(SEPARATORS, "join"),
        ),
    )
    span = F.struct(
        "kind",
        F.length("before").alias("start"),
        F.length(F.concat("before", "value")).alias("end"),
    )
    return df.select(
        F.concat("before", "value", _pseudorandom_choice(ENDINGS, "ending")).alias(
            "text"
        ),
        F.array_compact(
            F.array(F.when(F.col("context") >= F.col("needed"), span))
        ).alias("spans"),
    )
