"""Column expressions that validate candidate identifiers matched by a regex."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Check letters for Spanish national ID (DNI) numbers, indexed by the number modulo 23.
_DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"


def has_digit_count(candidate: Column, min_digits: int, max_digits: int) -> Column:
    return F.length(_extract_digits(candidate)).between(min_digits, max_digits)


def is_card_number(candidate: Column) -> Column:
    """Check for 12 to 19 digits that pass the Luhn checksum, which doubles every second digit from the right."""
    weighted = F.transform(
        _split_characters(F.reverse(_extract_digits(candidate))),
        lambda d, i: d.cast("int") * (1 + i % 2),
    )
    checksum = F.aggregate(
        weighted, F.lit(0), lambda acc, d: acc + F.when(d > 9, d - 9).otherwise(d)
    )
    return has_digit_count(candidate, 12, 19) & (checksum % 10 == 0)


def is_iban(candidate: Column) -> Column:
    """Validate an IBAN's length and mod-97 checksum.

    With the first four characters moved to the end and letters mapped to 10-35, the remainder must be 1.
    """
    compact = F.replace(candidate, F.lit(" "))
    rotated = F.concat(F.substr(compact, F.lit(5)), F.substring(compact, 1, 4))
    values = F.transform(
        _split_characters(rotated),
        lambda character: F.conv(character, 36, 10).cast("int"),
    )
    remainder = F.aggregate(
        values,
        F.lit(0),
        lambda acc, x: (acc * F.when(x > 9, 100).otherwise(10) + x) % 97,
    )
    return F.length(compact).between(15, 34) & (remainder == 1)


def is_dni(candidate: Column) -> Column:
    check_letter = F.substring(
        F.lit(_DNI_LETTERS), _extract_digits(candidate).cast("int") % 23 + 1, 1
    )
    return candidate.endswith(check_letter)


def is_ssn(candidate: Column) -> Column:
    """Reject SSNs in ranges that are never issued. SSNs have no check digit to validate."""
    return ~candidate.rlike("^(000|666|9)|-00-|-0000")


def is_ipv4(candidate: Column) -> Column:
    return F.forall(
        F.split(candidate, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int"), F.lit(256)) < 256,
    )


def _extract_digits(candidate: Column) -> Column:
    return F.regexp_replace(candidate, "[^0-9]", "")


def _split_characters(text: Column) -> Column:
    return F.split(text, "")
