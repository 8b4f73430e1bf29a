"""Regex generators for candidate PII spans. They are tuned for recall, and their spans may overlap."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.llm.pii import formats
from lanewise.llm.pii.expressions import let, prefix_scan

PII_KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")
CONTEXT_CHARS = 40


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex for one PII kind. Matches that pass the `proof` format check are PII regardless of model score."""

    kind: str
    pattern: str
    proof: Callable[[Column], Column] | None = None


def _with_word_boundaries(pattern: str) -> str:
    return f"(?<![0-9A-Za-z])(?:{pattern})(?![0-9A-Za-z])"


# Access key prefixes used by well-known services.
SECRET_PREFIX_PATTERN = "AKIA|ASIA|gh[pousr]_|xox[abprs]-|[sp]k[-_]|AIza|eyJ"
SPELLED_AT = r"[\[(](?:at|AT)[\])]"
SPELLED_DOT = r"[\[(](?:dot|DOT)[\])]"

# Possessive quantifiers prevent recursion in Java's regex engine, and lookbehinds prevent retries within long runs.
# The first four patterns still produce the same leftmost, non-overlapping matches as their unoptimized forms.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", formats.is_ip_address
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", formats.is_card_number),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", formats.is_phone_number),
    CandidateGenerator(
        "email",
        _with_word_boundaries(
            rf"[\w.+-]{{1,64}}+ ?{SPELLED_AT} ?[\w-]++(?:(?:\.| ?{SPELLED_DOT} ?)[\w-]++)++"
        ),
    ),
    CandidateGenerator(
        "ip",
        _with_word_boundaries(
            "(?=[A-Fa-f:]{0,38}+[0-9])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+"
        ),
    ),
    CandidateGenerator("card", _with_word_boundaries("[0-9]{4}(?:[ .-]?[0-9]{4}){3}")),
    CandidateGenerator(
        "phone",
        _with_word_boundaries(
            r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}"
        ),
    ),
    CandidateGenerator(
        "phone", _with_word_boundaries("0[0-9]{1,4}(?:[ ./-]?[0-9]{2,4}){2,4}")
    ),
    CandidateGenerator(
        "national_id", _with_word_boundaries("[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}")
    ),
    CandidateGenerator(
        "iban",
        _with_word_boundaries(
            "[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9]{1,3})?"
        ),
    ),
    CandidateGenerator(
        "secret",
        rf"(?<![\w+/-])(?={SECRET_PREFIX_PATTERN}|[A-Za-z_+/-]*+[0-9])[\w+/-]{{16,}}+={{0,2}}",
    ),
)

# Every generator match contains one of these, so texts without any can be skipped.
PREFILTER_PATTERN = f"[0-9@]|{SPELLED_AT}|{SECRET_PREFIX_PATTERN}"

# Shorter matches cannot identify a person. The shortest email address has five characters.
MIN_CANDIDATE_LENGTH = 5


def _passes_format_check(generator_index: Column, value: Column) -> Column:
    checks = (
        F.when(generator_index == i, generator.proof(value))
        for i, generator in enumerate(CANDIDATE_GENERATORS)
        if generator.proof
    )
    return F.coalesce(*checks, F.lit(False))


def _locate_candidates(matches: Column, generator_index: Column) -> Column:
    """Build one generator's candidates, computing offsets as prefix sums of match and gap lengths."""
    values, gaps = matches["values"], matches["gaps"]

    def build_candidate(value: Column, i: Column, ends: Column) -> Column:
        return F.struct(
            F.lit(
                [PII_KINDS.index(generator.kind) for generator in CANDIDATE_GENERATORS]
            )[generator_index].alias("kind"),
            (ends[i + 1] - F.length(value)).alias("start"),
            ends[i + 1].alias("end"),
            _passes_format_check(generator_index, value).alias("proven"),
            generator_index.alias("generator"),
            value.alias("value"),
            F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
        )

    def build_candidates(ends: Column) -> Column:
        return F.transform(
            values,
            lambda value, i: F.when(
                F.length(value) >= MIN_CANDIDATE_LENGTH, build_candidate(value, i, ends)
            ),
        )

    offset_deltas = F.transform(
        values, lambda value, i: F.length(gaps[i]) + F.length(value)
    )
    return F.array_compact(
        let(prefix_scan(offset_deltas, lambda a, b: a + b), build_candidates)
    )


def find_candidates(text: Column) -> Column:
    """Return an array of `(kind, start, end, proven, generator, value, before, after)`, with offsets in code points.

    `kind` and `generator` are indices into `PII_KINDS` and `CANDIDATE_GENERATORS`. Null text yields no candidates.
    """

    def extract_matches(pattern: str) -> Column:
        def with_gaps(values: Column) -> Column:
            return F.when(
                F.size(values) > 0,
                F.struct(values.alias("values"), F.split(text, pattern).alias("gaps")),
            )

        return let(F.regexp_extract_all(text, F.lit(pattern), 0), with_gaps)

    all_matches = F.when(
        text.rlike(PREFILTER_PATTERN),
        F.array(
            *(extract_matches(generator.pattern) for generator in CANDIDATE_GENERATORS)
        ),
    ).otherwise(F.array())
    candidates = F.transform(
        all_matches,
        lambda matches, i: F.when(matches.isNotNull(), _locate_candidates(matches, i)),
    )
    return F.flatten(F.array_compact(candidates))
