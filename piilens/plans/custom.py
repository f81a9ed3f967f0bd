"""A user's own detector, built with the public recognizer interface.

Any ``PatternRecognizer`` (one regex, a native validator, an entity type and a
score) or any object with ``entries`` and ``spans`` runs in the scan beside
the built-in recognizers and is scored and summarised like them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from piilens.operators.detectors import WORD, PatternRecognizer

# Letters A to Z, worth 10 to 35 in the identity-card check.
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ID_PATTERN = r"(?<![" + WORD + r"])[A-Z]{1,2}\d{6}\([0-9A]\)(?![" + WORD + r"])"


def identity_card_check(s: Column) -> Column:
    """Check character of ``A123456(3)``-shaped numbers: weights 9..2, a missing first letter worth 36."""
    core = F.regexp_extract(s, r"^([A-Z]{1,2})(\d{6})", 0)
    letters = F.regexp_extract(s, r"^([A-Z]{1,2})", 1)
    digits = F.regexp_extract(s, r"^[A-Z]{1,2}(\d{6})", 1)
    first = F.when(F.length(letters) == 2, F.instr(F.lit(_LETTERS), F.substring(letters, 1, 1)) + 9).otherwise(36)
    second = F.instr(F.lit(_LETTERS), F.substring(letters, -1, 1)) + 9
    total = first * 9 + second * 8
    for i in range(6):
        total = total + F.substring(digits, i + 1, 1).try_cast("int") * (7 - i)
    check = (11 - total % 11) % 11
    expected = F.when(check == 10, F.lit("A")).otherwise(check.cast("string"))
    given = F.regexp_extract(s, r"\(([0-9A])\)$", 1)
    return (F.length(core) > 0) & (given == expected)


def identity_card_recognizer(score: str = "0.90") -> PatternRecognizer:
    return PatternRecognizer("detect_identity_card", "ID_CARD", score, _ID_PATTERN, identity_card_check)
