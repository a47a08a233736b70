"""The raw delivery layout, the corpus rules and the streaming upserts."""

import datetime as dt
import os

import pandas as pd

from epistle.plans import queries, streams
from epistle.sources import corpus as cp
from epistle.sources import tables
from epistle.sources.store import Store
from epistle.streaming.letters import UpsertTable


def test_text_files_and_manifest_csv(spark, scratch):
    root = os.path.join(scratch, "delivery")
    os.makedirs(os.path.join(root, "train_set"))
    os.makedirs(os.path.join(root, "test_set"))
    # Made-up letters for the test.
    with open(os.path.join(root, "train_set", "1.txt"), "wb") as f:
        f.write("﻿Line one\r\nLine two\rend".encode("utf-8"))
    open(os.path.join(root, "train_set", "2.txt"), "wb").close()
    with open(os.path.join(root, "test_set", "9.txt"), "w") as f:
        f.write("unlisted")
    with open(os.path.join(scratch, "train_set.csv"), "w") as f:
        f.write("pk_id,category,master_tree,file_type\n1, rl ,office-001,HTM\n2,CL,office-002,pdf\n3,UU,office-003,txt\n")
    with open(os.path.join(scratch, "test_set.csv"), "w") as f:
        f.write("pk_id,category,master_tree,file_type\n")
    manifest = cp.union_splits(
        tables.scan_manifest_csv(spark, os.path.join(scratch, "train_set.csv"), "train"),
        tables.scan_manifest_csv(spark, os.path.join(scratch, "test_set.csv"), "test"),
    )
    files = tables.scan_text_files(spark, root)
    corpus, quarantine = cp.build_corpus(manifest, files)
    rows = {r.pk_id: r for r in corpus.collect()}
    assert rows[1].text == "Line one\nLine two\nend"
    assert rows[1].category == "RL" and rows[1].file_type == "htm"
    assert rows[2].text == ""
    reasons = sorted((r.reason, r.pk_id) for r in quarantine.collect())
    assert reasons == [("missing_file", 3), ("unlisted_file", 9)]


def test_no_break_spaces_around_values_are_trimmed(spark):
    rows = [(1, "RL\u00a0", None, "\u00a0PDF ", "train"), (1, " rl", "\u00a0", "pdf", "train"), (2, "\u00a0", "o 1", "a\u00a0b", "test")]
    found = cp.clean_manifest(spark.createDataFrame(rows, tables.MANIFEST_SCHEMA.simpleString()[7:-1]))
    assert sorted(map(tuple, found.collect())) == [(1, "train", "RL", None, "pdf"), (2, "test", None, "o 1", "a\u00a0b")]


def test_files_that_spark_hides_are_read(spark, scratch):
    # Made-up files: hidden, empty, malformed and in a folder of their own.
    files = {"train_set/.DS_Store": b"x", "train_set/_old.txt": b"", "notes.tmp": b"\xff\r\n", "test_set/deep/er/1.txt": "é".encode(), "train_set/a b%20c.gz": b"plain"}
    for name, raw in files.items():
        path = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(raw)
        os.utime(path, ns=(1_600_000_000_123_456_000,) * 2)
    os.makedirs(os.path.join(scratch, "empty_folder"))
    for root in (scratch, f"file:{scratch}/"):
        found = {r.path: r for r in tables.scan_text_files(spark, root).collect()}
        assert {p: r.text for p, r in found.items()} == {p: raw.decode("utf-8", "replace") for p, raw in files.items()}
        assert {r.length for r in found.values()} == {0, 1, 2, 3, 5} and {r.modified.microsecond for r in found.values()} == {123456}


def test_lists_keep_odd_values(spark, scratch):
    path = os.path.join(scratch, "train_set.csv")
    with open(path, "w", newline="") as f:
        f.write('pk_id,category,master_tree,file_type\n1," R,L","a ""b""\r\nc",\n2,"",,txt\n')
    rows = sorted(map(tuple, tables.scan_manifest_csv(spark, path, "train").collect()))
    assert rows == [(1, " R,L", 'a "b"\r\nc', None, "train"), (2, "", None, "txt", "train")]


def _write_tables(folder, manifest, files):
    os.makedirs(folder, exist_ok=True)
    manifest.to_parquet(os.path.join(folder, "letter_manifest.parquet"), index=False)
    _to_parquet(files, os.path.join(folder, "letter_files.parquet"))


def _to_parquet(df, path):
    df.to_parquet(path, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)


def _made_up_tables():
    t0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    manifest = pd.DataFrame({
        "pk_id": [1, 2, 3, 4, 4, 5],
        "category": ["RL", "CL", "UU", "RL", "CL", "RL"],
        "master_tree": ["o-1", "o-2", "o-3", "o-4", "o-4", None],
        "file_type": ["htm", "pdf", "txt", "htm", "htm", "txt"],
        "split": ["train", "train", "test", "train", "train", "test"],
    })
    # Made-up deliveries: a late older copy, a re-delivery, a bad path and an unlisted id.
    files = pd.DataFrame({
        "path": ["train_set/1.txt", "train_set/2.txt", "train_set/1.txt", "test_set/3.txt", "notes.tmp",
                 "train_set/4.txt", "test_set/5.TXT", "train_set/1.txt", "train_set/7.txt"],
        "modified": [t0 + dt.timedelta(days=d) for d in (5, 1, 9, 2, 3, 4, 6, 1, 7)],
        "length": [0] * 9,
        "text": ["one v2\n1. Alpha", "two", "one v3\n1. Beta\n1. Gamma", "three", "junk", "four", "five",
                 "one v1", "seven"],
    })
    return manifest, files


def test_stream_matches_batch_under_restarts(spark, scratch):
    manifest, files = _made_up_tables()
    tables_dir = os.path.join(scratch, "tables")
    _write_tables(tables_dir, manifest, files)
    arrivals = os.path.join(scratch, "arrivals")
    os.makedirs(arrivals)
    store = Store(spark, os.path.join(scratch, "store"))
    # First run sees two deliveries, the restart sees the rest.
    chunks = [files.iloc[0:3], files.iloc[3:6], files.iloc[6:9]]
    for i, chunk in enumerate(chunks[:2]):
        _to_parquet(chunk, os.path.join(arrivals, f"part-{i}.parquet"))
    streams.incremental_letter_ingest(spark, tables_dir, folder=arrivals, glob="*.parquet", store=store)
    _to_parquet(chunks[2], os.path.join(arrivals, "part-2.parquet"))
    got = streams.incremental_letter_ingest(spark, tables_dir, folder=arrivals, glob="*.parquet", store=store)
    m = tables.read_manifest(spark, tables_dir)
    f = tables.read_files(spark, tables_dir)
    batch, _ = cp.build_corpus(m, f)
    assert sorted(tuple(r) for r in got.drop("modified").collect()) == sorted(tuple(r) for r in batch.collect())
    texts = {r.pk_id: r.text for r in got.collect()}
    assert texts[1].startswith("one v3")
    rejects = spark.read.parquet(store.path("stream", "quarantine"))
    assert sorted(map(str, rejects.collect())) == sorted(map(str, cp.find_rejects(m, f).collect()))

    feats = streams.streaming_feature_extraction(spark, tables_dir, folder=arrivals, glob="*.parquet",
                                                 store=Store(spark, os.path.join(scratch, "store2")))
    by_id = {r.pk_id: r for r in feats.collect()}
    assert by_id[1].enumeration_count == 2 and by_id[1].enumeration_repeated


def test_a_table_of_several_files_is_streamed_whole(spark, scratch):
    manifest, files = _made_up_tables()
    _write_tables(scratch, manifest, files)
    several = os.path.join(scratch, "several")
    os.makedirs(os.path.join(several, "letter_files.parquet"))
    manifest.to_parquet(os.path.join(several, "letter_manifest.parquet"), index=False)
    for i, start in enumerate((0, 4)):
        _to_parquet(files.iloc[start:start + 4 + i], os.path.join(several, "letter_files.parquet", f"part-{i}.parquet"))
    rows = lambda df: sorted(map(str, df.collect()))
    for job in (streams.incremental_letter_ingest, streams.streaming_feature_extraction, streams.streaming_quarantine):
        found = rows(job(spark, several))
        assert found and found == rows(job(spark, scratch))


def test_folding_keeps_the_newest_rows_and_later_batches(spark, scratch):
    table = UpsertTable(spark, os.path.join(scratch, "upserts"))
    rows = lambda *r: spark.createDataFrame(list(r), "pk_id bigint, modified int, path string")
    table.write_delta(rows((1, 1, "a"), (2, 1, "b")), 0)
    table.write_delta(rows((1, 3, "c")), 1)
    table.fold(after=3)
    assert table.deltas().count() == 3
    table.fold(after=2)
    assert table.deltas().count() == 2
    table.write_delta(rows((1, 2, "late"), (2, 5, "d")), 2)
    assert sorted(r.path for r in table.current().collect()) == ["c", "d"]


def test_texts_are_shuffled_once(spark, scratch):
    manifest, files = _made_up_tables()
    _write_tables(scratch, manifest, files)
    corpus, rejects = cp.build_corpus(tables.read_manifest(spark, scratch), tables.read_files(spark, scratch))
    assert corpus._jdf.queryExecution().optimizedPlan().toString().count("Window [") == 1
    read = lambda df: df._jdf.queryExecution().sparkPlan().toString()
    assert "text:string" in read(corpus) and "text:string" not in read(rejects)


def test_stored_results_are_found_again_until_the_tables_change(spark, scratch):
    manifest, files = _made_up_tables()
    _write_tables(scratch, manifest, files)
    first, second = (queries.materialize_once(spark, scratch) for _ in range(2))
    assert first.inputFiles() == second.inputFiles()
    words = {r.term for r in second.collect()}
    _write_tables(scratch, manifest, files.assign(text=files["text"] + " omega"))
    assert {r.term for r in queries.materialize_once(spark, scratch).collect()} == words | {"omega"}


def test_a_stopped_stream_goes_on_in_a_later_call(spark, scratch):
    manifest, files = _made_up_tables()
    _write_tables(scratch, manifest, files)
    arrivals = os.path.join(scratch, "arrivals")
    os.makedirs(arrivals)
    for i, chunk in enumerate((files.iloc[:4], files.iloc[4:])):
        _to_parquet(chunk, os.path.join(arrivals, f"part-{i}.parquet"))
        found = streams.incremental_letter_ingest(spark, scratch, folder=arrivals, glob="*.parquet")
    batch, _ = cp.build_corpus(tables.read_manifest(spark, scratch), tables.read_files(spark, scratch))
    assert sorted(r.pk_id for r in found.collect()) == sorted(r.pk_id for r in batch.collect())
    assert len({name.rsplit("/", 2)[1] for name in found.inputFiles()}) == 2


def test_streamed_rejects_equal_those_of_the_batch_build(spark, scratch):
    """However arrivals are grouped, and also half-way: a missing file that comes and a file that is replaced change their rows."""
    manifest, files = _made_up_tables()
    files = pd.concat([files, files.iloc[[0, 4]]])
    _write_tables(scratch, manifest, files)
    listed = tables.read_manifest(spark, scratch)
    for cuts in ([4, 11], [1, 2, 5, 6, 9, 11]):
        arrivals = os.path.join(scratch, f"arrivals-{len(cuts)}")
        os.makedirs(arrivals)
        store = Store(spark, os.path.join(scratch, f"store-{len(cuts)}"))
        for start, end in zip([0, *cuts], cuts):
            _to_parquet(files.iloc[start:end], os.path.join(arrivals, f"part-{start}.parquet"))
            found = streams.streaming_quarantine(spark, scratch, folder=arrivals, glob="*.parquet", store=store)
            wanted = cp.find_rejects(listed, spark.createDataFrame(files.iloc[:end]))
            assert sorted(map(str, found.collect())) == sorted(map(str, wanted.collect()))


def test_streamed_rejects_of_given_tables(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    wanted = queries.corpus_quarantine(spark, odd)
    assert sorted(map(str, streams.streaming_quarantine(spark, odd).collect())) == sorted(map(str, wanted.collect()))
