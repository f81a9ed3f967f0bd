"""The word rule for matching prose: ASCII letters in one case, digits and all other scripts' characters."""

from __future__ import annotations

import numpy as np

from piilens.llm.text import byte_set

WORD_BYTES = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20
