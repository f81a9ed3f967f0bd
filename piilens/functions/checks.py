"""Check-digit and validity tests as native Spark expressions.

Each function maps a candidate string ``Column`` to a boolean ``Column`` and
stays inside the JVM: no Python worker is needed to validate a match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from piilens.functions.spans import bound

# The Base58 alphabet of wallet addresses: 1-9, A-Z without I and O, a-z without l.
BASE58_ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
# English month abbreviations, January first.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

_LIMB_BITS = 56
_LIMB_MASK = (1 << _LIMB_BITS) - 1


def digits_only(s: Column) -> Column:
    return F.regexp_replace(s, r"[^0-9]", "")


def luhn(s: Column) -> Column:
    """Luhn check over the digits of ``s``, separators ignored."""
    return F.call_function("luhn_check", digits_only(s))


def _int(s: Column, pos: int, length: int) -> Column:
    return F.substring(s, pos, length).try_cast("int")


def valid_ymd(y: Column, m: Column, d: Column) -> Column:
    """The Gregorian date exists and its year lies in 1000..9999."""
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    month_days = (
        F.when(m == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(m.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )
    return (
        y.between(1000, 9999)
        & m.between(1, 12)
        & (d >= 1)
        & (d <= month_days)
    )


def valid_date_text(s: Column) -> Column:
    """Validity of a date written ``YYYY-MM-DD``, ``DD/MM/YYYY`` (either order) or ``D Mon YYYY``."""
    parts = F.split(s, " ")
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(F.get(parts, 1))).cast("int")
    return (
        F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), valid_ymd(_int(s, 1, 4), _int(s, 6, 2), _int(s, 9, 2)))
        .when(
            s.rlike(r"^\d{2}/\d{2}/\d{4}$"),
            valid_ymd(_int(s, 7, 4), _int(s, 4, 2), _int(s, 1, 2))
            | valid_ymd(_int(s, 7, 4), _int(s, 1, 2), _int(s, 4, 2)),
        )
        .otherwise(valid_ymd(F.get(parts, 2).try_cast("int"), month, F.get(parts, 0).try_cast("int")))
    )


def medical_license_check(s: Column) -> Column:
    """Two letters and seven digits d1..d7 with (d1+d3+d5 + 2(d2+d4+d6)) mod 10 = d7."""
    d = [_int(s, 3 + i, 1) for i in range(7)]
    return ((d[0] + d[2] + d[4] + 2 * (d[1] + d[3] + d[5])) % 10) == d[6]


def _base58_limbs(s: Column) -> Column:
    """The Base58 value of ``s`` as four 56-bit limbs, least significant first."""
    zero = F.lit(0).cast("long")
    start = F.struct(zero.alias("l0"), zero.alias("l1"), zero.alias("l2"), zero.alias("l3"))
    mask = F.lit(_LIMB_MASK).cast("long")

    def step(acc: Column, ch: Column) -> Column:
        digit = (F.instr(F.lit(BASE58_ALPHABET), ch) - 1).cast("long")
        t0 = acc["l0"] * 58 + digit
        t1 = acc["l1"] * 58 + F.shiftright(t0, _LIMB_BITS)
        t2 = acc["l2"] * 58 + F.shiftright(t1, _LIMB_BITS)
        t3 = acc["l3"] * 58 + F.shiftright(t2, _LIMB_BITS)
        return F.struct(
            t0.bitwiseAND(mask).alias("l0"),
            t1.bitwiseAND(mask).alias("l1"),
            t2.bitwiseAND(mask).alias("l2"),
            t3.alias("l3"),
        )

    return F.aggregate(F.split(s, ""), start, step)


def base58check(s: Column) -> Column:
    """Base58Check: 25 bytes whose last four equal the start of SHA-256(SHA-256(first 21)).

    Leading ``1`` characters stand for zero bytes, as in the usual decoding, so
    the zero bytes they give plus the value's own bytes must come to 25.
    """
    def check(full_hex: Column) -> Column:
        value_bytes = F.ceil(F.length(F.regexp_replace(full_hex, r"^0+", "")) / 2)
        leading_ones = F.length(F.regexp_extract(s, r"^1*", 0))
        bytes25 = F.lower(F.substring(full_hex, 7, 50))
        digest = F.sha2(F.unhex(F.sha2(F.unhex(F.substring(bytes25, 1, 42)), 256)), 256)
        return (
            F.startswith(full_hex, F.lit("000000"))
            & ((leading_ones + value_bytes) == 25)
            & (F.substring(digest, 1, 8) == F.substring(bytes25, 43, 8))
        )

    as_hex = lambda limbs: F.concat(*[F.lpad(F.hex(limbs[f"l{i}"]), 14, "0") for i in (3, 2, 1, 0)])
    return bound(bound(_base58_limbs(s), as_hex), check)
