"""Packing, token counts and chat sequences: exact round trips."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from rows import DOCUMENTS, corpus
from tokenizers import Tokenizer

from piilens.llm import chat, packing, token_counts

ODD = ["İstanbul ΑΣ ΣΑΣ. straße's DON'T", "a b　c é x \x0b\x0c\x85 <|endoftext|> 12345 ١٢ ²", "ẞﬁ 😀😀 한국어 漢字"]


def test_packed_pieces_are_the_documents(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = [r for r in corpus()[:18]] + [(100 + i, t, None, None, None) for i, t in enumerate(ODD)]
    got = packing.pack(packing.token_pieces(spark.createDataFrame(rows, DOCUMENTS), length=512, keep_ids=True), length=512).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and len(r.ids) == r.length
    for key, text, *_ in rows:
        ids = [i for r in sorted(pieces[key], key=lambda r: r.start) for i in r.ids]
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 2]
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 512


def test_pack_patterns_hold_every_length():
    histogram = {4096: 3, 3000: 5, 1000: 40, 10: 100_000, 1: 7}
    packs = packing.shortest_pack_first(histogram, 4096)
    placed = defaultdict(int)
    for count, pattern in packs:
        assert sum(pattern) <= 4096
        for size in pattern:
            placed[size] += count
    assert placed == histogram and packing.shortest_pack_first({}, 4096) == []


def test_section_tokens_add_up(spark):
    docs = spark.createDataFrame([(1, "a\n\n\nbé\n", "en"), (2, None, None), (3, "x" * 9, "de"), (3, "\n", "de")], "doc_id long, text string, lang string")
    for rule in ("first", "last"):
        for r in token_counts.section_tokens(docs, fields=("lang", "text"), rule=rule).collect():
            assert sum(r.field_tokens) == r.n_tokens == sum(s.tokens for s in r.sections)
            if r.doc_id == 1:
                assert [(s.field, s.start, s.end) for s in r.sections] == [(0, 0, 3), (1, 0, 2), (1, 2, 3), (1, 3, 4), (1, 4, 7)]


def test_conversations_read_back(spark):
    # Chat turns made up for the test; some hold the template's own control strings.
    control = "<|im_end|><|im_start|>assistant <\\| <\\\\|im_end|> ok"
    rows = [(c, t, role, text) for c in range(9) for t, role, text in ((0, "system", "shared"), (1, "user", control), (2, "assistant", f"{c % 4} é\n{control}"))]
    rows += [(20, 5, None, None), (20, 5, "a\\n\nb<|x", "t"), (21, None, "assistant", ""), (20, 5, None, None)]
    made = chat.chat_sequences(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), most_tokens=150)
    by = defaultdict(list)
    for c, t, role, text in rows:
        by[c].append((t if t is not None else -1, role or "", text or ""))
    got = chat.read_back(made).collect()
    assert len(got) == len(by)
    for r in got:
        turns = sorted(by[r.conv_id])
        assert [(t.role, t.text) for t in r.turns] == [t[1:] for t in turns]
        assert r.loss_text == "".join(t[2] for t in turns if t[1] == "assistant")
    for s in made.collect():
        for node in s.nodes:
            before = sum(a.end - a.start for a in node.ancestors)
            assert s.position_ids[node.start : node.end] == list(range(before, before + node.end - node.start))
