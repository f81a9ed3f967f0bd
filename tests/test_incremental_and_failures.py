"""Profiles kept current file by file, and failures reported by every scan."""

from __future__ import annotations

import pytest

from piilens import jobs
from piilens.operators import detectors as D
from piilens.plans import incremental as I
from piilens.plans import profiles as P
from piilens.sources.catalog import mount_folder
from piilens.sources.cells import unpivot_strings

from helpers import rows_of


@pytest.fixture()
def grown(spark, scratch):
    # Made-up contacts, some repeated within a file and across files.
    files = [["ann@x.test", "none", None], ["ann@x.test", "ann@x.test", "+852 9123 4567"], ["b@x.test"]]
    path = f"{scratch}/people.parquet"

    def add(i: int) -> None:
        spark.createDataFrame([(v, k) for k, v in enumerate(files[i])], "data_file string, n int").coalesce(1).write.mode("append").parquet(path)

    schema = "grown_" + scratch.rsplit("-", 1)[1].lower()
    return add, lambda: mount_folder(spark, scratch, ["people"], schema, "local"), f"local.{schema}.*"


def test_only_new_files_are_read(spark, scratch, grown, monkeypatch):
    add, mount, pattern = grown
    read = []
    scan = I.file_cells
    monkeypatch.setattr(I, "file_cells", lambda df, ref, paths: read.append(len(paths)) or scan(df, ref, paths))
    run = lambda recs=(D.EMAIL, D.PHONE): rows_of(I.incremental_profile(spark, pattern, list(recs), f"{scratch}/state", files_at_once=1))
    full = lambda: rows_of(P.profile(unpivot_strings(spark, pattern), [D.EMAIL, D.PHONE], distinct=True))
    add(0)
    mount()
    assert run() == full() and read == [1]
    add(1)
    add(2)
    first = run()
    assert read == [1, 1, 1] and first == full() and len(first) == 2
    assert run() == first and read == [1, 1, 1]
    assert run([D.EMAIL]) != first and len(read) == 6  # other detectors: everything is new to them


def test_results_without_a_record_do_not_count(spark, scratch, grown, monkeypatch):
    add, mount, pattern = grown
    add(1)
    mount()
    run = lambda: I.incremental_profile(spark, pattern, [D.EMAIL], f"{scratch}/state")
    with monkeypatch.context() as stop:
        stop.setattr(type(spark), "createDataFrame", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run()
    assert [tuple(r)[4:] for r in run().collect()] == [("EMAIL_ADDRESS", 2 / 3, 1.0)]


def test_spark_opens_no_other_file(spark, grown):
    add, mount, pattern = grown
    for i in range(3):
        add(i)
    mount()
    df = spark.table(pattern.replace("local.", "").replace("*", "people"))
    one = df.where(I.F.col("_metadata.file_path").isin(list(I.present_files(df).values())[:1]))
    one.collect()
    assert one.rdd.getNumPartitions() == 1 and one.count() in (1, 3)


class FailsOnBad:
    """A tagger made up for the test: it finds the first letter, and fails on texts with "bad"."""

    def __call__(self):
        def tag(texts):
            if any("bad" in t for t in texts):
                raise ValueError("bad text")
            return [[("PER", 0, 1, 0.9)] for _ in texts]

        return tag
