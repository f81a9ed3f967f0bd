"""Texts and tables that break naive code: endless white space, written-out control tokens, clashing column names."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
import regex
from rows import corpus, prose
from tokenizers import Tokenizer

from piilens.llm import chat, near_copies, packing, secrets, token_counts

NAMES = ["key", "row", "group_id", "blob", "spans", "piece", "part", "rank", "before", "place", "_key", "_blob", "_part"]


@pytest.fixture(scope="module")
def encoding():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return token_counts.byte_encoding(file.read())[0]


def test_white_space_by_itself_keeps_the_ids(encoding, monkeypatch):
    monkeypatch.setattr(token_counts, "LONG_SPACE", regex.compile(token_counts.LONG_SPACE.pattern.replace("10000", "3")))
    pick = random.Random(1)
    for _ in range(3000):
        text = "".join(pick.choice(["a", "é", "1", "!", " ", " ", "\n", "\n\n", "\t", "\x85", "\x1c", "　"]) for _ in range(pick.randrange(30)))
        assert token_counts.encoded(encoding, text) == encoding.encode_ordinary(text)


def test_a_million_line_ends(spark):
    long = "a" + "\n" * 1_000_000 + "b" + " " * 3_000_000
    docs = spark.createDataFrame([(1, long)], "doc_id long, text string")
    row = token_counts.section_tokens(docs, fields=("text",)).select("n_tokens", "field_tokens").first()
    assert row.n_tokens == sum(row.field_tokens) > 1000
    turns = spark.createDataFrame([(1, 0, "assistant", long)], "conv_id long, turn long, role string, text string")
    assert chat.read_back(chat.chat_sequences(turns)).first().loss_text == long


def test_control_tokens_in_texts_have_the_ids_of_the_library(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["a<|endoftext|>b", "<|endoftext|><|startoftext|> É<|endoftext|>", "<|EndOfText|> <|endoftext", " <|endoftext|>\n'S<|startoftext|>'s"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.ids for r in packing.token_pieces(docs, keep_ids=True).collect()}
    assert got == {i: [*library.encode(t, add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}


def test_columns_of_any_name_stay(spark):
    # The key is made up for the test.
    rows = [(r[0], r[1], *(f"{n}{r[0]}" for n in NAMES)) for r in corpus()[:12]]
    rows.append((50, "x token=abcdefghijkl0123 " + prose(77, 9), *(f"{n}50" for n in NAMES)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} string" for n in NAMES))
    own = lambda made: all(r[n] == f"{n}{r.doc_id}" for r in made for n in NAMES)
    kept = near_copies.without_near_copies(docs)
    assert kept.columns == docs.columns and own(kept.collect())
    masked = secrets.without_secrets(docs)
    found = masked.collect()
    assert masked.columns == docs.columns and own(found) and len(found) == len(rows)
    assert "abcdefghijkl0123" not in next(r.text for r in found if r.doc_id == 50)
    pieces = packing.token_pieces(docs).join(docs.drop("text"), "doc_id")
    packed = packing.pack(pieces).collect()
    assert own(packed) and Counter(r.doc_id for r in packed) == Counter(r.doc_id for r in pieces.collect())
