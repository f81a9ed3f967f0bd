"""Subword ids of whole batches for a BPE vocabulary with word ends.

The vocabulary file is that of the ``tokenizers`` library. Its merges are run
by ``tiktoken``, which is several times faster, and each distinct word of a
batch is encoded once. That is exact because the vocabulary drops white space,
so that no id spans two words; tests compare the ids with the library's own.
"""

from __future__ import annotations

import json
import os
import unicodedata
from itertools import repeat

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

from piilens.llm.text import Texts, byte_set, runs

#: The vocabulary's own split of a text into pieces.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END, END_BYTE = "</w>", b"\xff"
CUT = ~byte_set((0x20, 0x20), (0x09, 0x0A), (0x0D, 0x0D))
#: Distinct words kept encoded in one Python process; beyond that the store starts anew.
KEPT_WORDS = 500_000


def vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Send a vocabulary file, read on the driver, to all executors (its size does not grow with the data)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one letter: printable ones as themselves, others from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordIds:
    """Encodes words and keeps the ids of those seen before.

    With ``control``, the vocabulary's control tokens written out in a text get
    their own ids, as they do in the ``tokenizers`` library by default; without
    it they are ordinary text.
    """

    def __init__(self, file: bytes, control: bool = False):
        letters = _byte_letters()
        ranks = {}
        parsed = json.loads(file)
        vocab = parsed["model"]["vocab"]
        self._control = {t["content"]: t["id"] for t in parsed["added_tokens"]} if control else {}
        self._controls = regex.compile("(" + "|".join(map(regex.escape, self._control)) + ")") if self._control else None
        for token, number in vocab.items():
            body = token.removesuffix(WORD_END)
            if all(c in letters for c in body):
                ranks[bytes(letters[c] for c in body) + END_BYTE * (body != token)] = number
        ranks[END_BYTE] = max(vocab.values()) + 1  # never produced: a piece's last letter always joins it
        #: Ids of a text's start and end follow those of the vocabulary's pieces.
        self.start = max(i for t, i in vocab.items() if not t.startswith("<|")) + 1
        self.end = self.start + 1
        self.size = self.start + 2
        #: Whether a piece of text ends with this id, so that the next id begins another.
        self.final = np.zeros(self.size, bool)
        self.final[[number for token, number in vocab.items() if token.endswith(WORD_END)] + [self.start, self.end]] = True
        self._encode = tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece
        self._pieces = regex.compile(PIECES)
        self._empty()

    def _empty(self) -> None:
        self._slots: dict[int, int] = {}
        self._starts = self._lengths = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.int32)

    def word(self, text: str) -> list[int]:
        if self._controls and self._controls.search(text):
            return [i for part in self._controls.split(text) for i in ([self._control[part]] if part in self._control else self._plain(part))]
        return self._plain(text)

    def _plain(self, text: str) -> list[int]:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        text = text.replace("Σ", "σ").lower()  # letter by letter: no special form at the end of a word
        if text.isalpha():
            return self._encode(text.encode() + END_BYTE)
        ids: list[int] = []
        for piece in self._pieces.findall(text):
            ids += self._encode(piece.encode() + END_BYTE)
        return ids

    def before(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The id before each one in its word; the start before the first."""
        out = np.empty(len(ids), np.int64)
        out[1:] = ids[:-1]
        out[(np.cumsum(lengths) - lengths)[lengths > 0]] = self.start
        return out

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows end to end, and each row's number of ids."""
        starts, ends, first = texts.words(CUT)
        ids, lengths = self.spans(texts, starts, ends)
        total = np.concatenate([[0], np.cumsum(lengths)])
        return ids, np.diff(total[first])

    def spans(self, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the given words end to end, and each word's number of ids."""
        place, distinct = pd.factorize(texts.hashes(starts, ends))
        one = np.zeros(len(distinct), np.int64)
        one[place] = np.arange(len(place))
        if len(self._slots) > KEPT_WORDS:
            self._empty()
        slots = np.fromiter(map(self._slots.get, distinct.tolist(), repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(slots < 0)
        if len(new):
            raw = texts.data.tobytes()
            made = [self.word(raw[a:b].decode()) for a, b in zip(starts[one[new]].tolist(), ends[one[new]].tolist(), strict=True)]
            lengths = np.fromiter(map(len, made), np.int64, len(made))
            slots[new] = len(self._starts) + np.arange(len(new))
            self._slots.update(zip(distinct[new].tolist(), slots[new].tolist(), strict=True))
            self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(lengths) - lengths])
            self._lengths = np.concatenate([self._lengths, lengths])
            self._ids = np.concatenate([self._ids, np.fromiter((i for ids in made for i in ids), np.int32, int(lengths.sum()))])
        slot = slots[place]
        lengths = self._lengths[slot]
        word, at = runs(lengths)
        return self._ids[self._starts[slot][word] + at], lengths
