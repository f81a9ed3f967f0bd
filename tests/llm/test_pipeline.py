"""The whole way from raw documents to packed sequences."""

from __future__ import annotations

import os
from collections import defaultdict

import corpus_pipeline
from rows import prose
from tokenizers import Tokenizer

DOCUMENTS = "doc_id long, text string, source string, key string"
LABELS = "doc_id long, toxic int, quality int"


def _folder(spark, scratch, documents, labels, benchmark):
    for name, rows, schema in (("documents", documents, DOCUMENTS), ("labels", labels, LABELS), ("benchmark", benchmark, "item_id string, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_documents_go_through_all_stages(spark, scratch):
    # Insults, the test question and the secret are made up.
    question = prose(900, 14)
    rows = [(i, prose(i, 70) + (" zlurg" if i % 4 == 0 else ""), "web", None) for i in range(300)]
    rows += [(1000, rows[1][1], "copy", None), (1001, rows[2][1] + " tail", "near", None), (1002, f"{prose(901, 40)} {question} end", "leak", None)]
    rows += [(1003, prose(902, 30) + " password=abcdefghijkl0123", "config", None), (1004, None, None, None), (1005, "", "empty", None)]
    labels = [(i, int(i % 4 == 0), 1) for i in range(200)]
    packed = corpus_pipeline.run(spark, _folder(spark, scratch, rows, labels, [("q1", question)])).collect()
    pieces = defaultdict(list)
    for r in sorted(packed, key=lambda r: r.start):
        pieces[r.doc_id] += r.ids
    assert set(pieces) == {i for i in range(300) if i % 4} | {1003, 1004, 1005}
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = lambda text: [*library.encode(text, add_special_tokens=False).ids, 2]
    assert all(pieces[i] == ids(rows[i][1]) for i in range(300) if i % 4)
    assert pieces[1004] == pieces[1005] == [2]
    assert "abcdefghijkl" not in library.decode(pieces[1003]).replace(" ", "") and len(pieces[1003]) > 30


def test_no_documents_make_no_sequences(spark, scratch):
    assert corpus_pipeline.run(spark, _folder(spark, scratch, [], [], [])).collect() == []
