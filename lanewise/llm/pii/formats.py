"""Format and checksum validation for PII values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_chars(value: Column, char_class: str) -> Column:
    """Count the characters in the value that match a regex character class."""
    return F.length(F.regexp_replace(value, f"[^{char_class}]+", ""))


def is_card_number(value: Column) -> Column:
    """Return whether the value has 12 to 19 digits that pass the Luhn check."""
    digits = F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)).cast(
        "array<int>"
    )
    doubled_digit_sums = F.lit([sum(divmod(2 * digit, 10)) for digit in range(10)])
    terms = F.transform(
        digits,
        lambda digit, i: F.when(i % 2 == 1, doubled_digit_sums[digit]).otherwise(digit),
    )
    return count_chars(value, "0-9").between(12, 19) & (
        F.aggregate(terms, F.lit(0), lambda a, b: a + b) % 10 == 0
    )


def is_phone_number(value: Column) -> Column:
    """Return whether the value has 9 to 15 digits, as expected of an international phone number."""
    return count_chars(value, "0-9").between(9, 15)


def is_ip_address(value: Column) -> Column:
    """Return whether every dot-separated part is an integer no greater than 255."""
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def is_iban(value: Column) -> Column:
    """Return whether the value matches the IBAN format and passes the mod-97 checksum."""
    normalized = F.replace(value, F.lit(" "))
    chars = F.regexp_extract_all(
        F.regexp_replace(normalized, "^(.{4})(.*)", "$2$1"), F.lit("[0-9A-Z]"), 0
    )
    char_values = F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int"))
    remainder = F.aggregate(
        char_values,
        F.lit(0),
        lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
    )
    return normalized.rlike("^[A-Z]{2}[0-9]{2}[0-9A-Z]{11,30}$") & (remainder == 1)
