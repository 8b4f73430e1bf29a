"""Feature extraction for PII candidates: format and context encoded as small integers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.llm.pii import formats
from lanewise.llm.pii.candidates import (
    CANDIDATE_GENERATORS,
    SECRET_PREFIX_PATTERN,
    PII_KINDS,
)

# Features range from 0 to this value.
MAX_FEATURE_VALUE = 47

# Context keywords for each PII kind in English, German, French and Spanish, followed by those for non-PII numbers.
CUES = {
    "email": ("email", "e-mail", "mail", "contact", "courriel", "correo"),
    "ip": ("ip", "ipv6", "host", "client", "server", "login from"),
    "card": (
        "card",
        "credit card",
        "visa",
        "mastercard",
        "amex",
        "kreditkarte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "handy",
        "téléphone",
        "teléfono",
        "móvil",
    ),
    "national_id": (
        "ssn",
        "social security",
        "tax id",
        "national id",
        "passport",
        "ausweis",
        "sécurité sociale",
    ),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "secret": (
        "token",
        "key",
        "api_key",
        "secret",
        "password",
        "bearer",
        "passwort",
        "mot de passe",
        "contraseña",
    ),
}
NEGATIVE_CUES = """order invoice isbn version build serial part sku ticket tracking commit sha1 checksum hash
    bestellung rechnung commande facture pedido factura""".split()

SHAPE_PATTERNS = (
    r"^\+",
    "^0",
    "^[2-6]",
    r"\(",
    "::",
    "^[0-9A-Fa-f-]+$",
    f"^(?:{SECRET_PREFIX_PATTERN})",
    "^[0-9]{3}-[0-9]{2}-[0-9]{4}$",
    "^(?:(?:19|20)[0-9]{2}[./-][01][0-9][./-][0-3][0-9]|[0-3][0-9][./-][0-3][0-9][./-](?:19|20)[0-9]{2})",
)


def _has_preceding_cue(before: Column, cues: Iterable[str]) -> Column:
    """Return whether a cue precedes the candidate with at most three short words in between."""
    return before.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{'|'.join(cues)})(?:\P{{L}}++\p{{L}}{{1,7}}+){{0,3}}\P{{L}}*+$"
    )


def features(candidate: Column) -> Column:
    """Return the integer feature array for a candidate from `find_candidates`."""
    value = candidate["value"]
    before = candidate["before"]
    after = candidate["after"]
    counts = [
        F.length(value),
        *(
            formats.count_chars(value, char_class)
            for char_class in ("0-9", "a-z", "A-Z", " ./-", ":")
        ),
        F.size(F.array_distinct(F.split(value, ""))),
    ]
    cue_checks = (
        F.when(candidate["kind"] == i, _has_preceding_cue(before, CUES[kind]))
        for i, kind in enumerate(PII_KINDS)
    )
    is_card = candidate["kind"] == PII_KINDS.index("card")
    flags = [
        *(candidate["generator"] == i for i in range(len(CANDIDATE_GENERATORS))),
        *(value.rlike(pattern) for pattern in SHAPE_PATTERNS),
        F.when(is_card, formats.is_card_number(value)).otherwise(
            formats.is_iban(value)
        ),
        F.coalesce(*cue_checks),
        _has_preceding_cue(before, NEGATIVE_CUES),
        before.rlike("""[:=] ?["']?$"""),
        before.rlike(r"(?:[A-Za-z+(]|[0-9)][ ./:-]?)\z"),
        after.rlike("^(?:[A-Za-z)]|[ ./:-]?[0-9])"),
    ]
    return F.array(
        *(F.least(count, F.lit(MAX_FEATURE_VALUE)) for count in counts),
        *(flag.cast("int") for flag in flags),
    )
