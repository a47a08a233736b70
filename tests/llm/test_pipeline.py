"""The stages from raw documents to batches, on made-up rows and on an empty table."""

import os
import random

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizers")

COMMON = "the of and to in is that for it on with as".split()


def prose(seed, n=60):
    pick = random.Random(seed)
    return " ".join(w for _ in range(n // 2) for w in (pick.choice(COMMON), f"word{pick.randrange(5000)}"))


def write(spark, folder, docs, labels):
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_every_stage_does_its_work(spark, scratch):
    rows = [(i, prose(i)) for i in range(40)]
    rows += [(3, prose(3)), (3, prose(3)), (50, prose(5).upper()), (51, prose(6) + " more"), (52, "short"), (53, None), (54, prose(77, 4000))]
    write(spark, scratch, [(i, t, "en", "a", 1) for i, t in rows], [(i, int(i % 8 > 0), int(i % 16 == 1)) for i in range(40)])
    table, ids = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        table = corpus_pipeline.stored(stage(spark, table, scratch), name.replace(" ", "-"))
        ids[name] = sorted(r.doc_id for r in table.collect())
        assert table.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert ids["quality rules"] == sorted([*range(40), 3, 3, 50, 51, 54])
    assert ids["exact duplicates"] == sorted({*range(40), 50, 51, 54} - {5})
    assert ids["near duplicates"] == sorted({*range(40), 50, 54} - {5})
    mixed = ids["domain mixing"]
    assert len(mixed) == len(set(mixed)) and set(mixed) <= set(ids["near duplicates"])
    batches = corpus_pipeline.STAGES[-1][1](spark, table, scratch)
    assert sorted(r.doc_id for r in batches.collect()) == mixed


def test_an_empty_table_gives_no_batches(spark, scratch):
    write(spark, scratch, [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
