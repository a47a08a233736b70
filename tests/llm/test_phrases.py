import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from epistle.llm import phrases
from epistle.llm.jobs import collocations
from epistle.llm.phrase_index import PhraseIndex

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, longest=3, least=10, share=50, most=2000):
    count, total, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                count[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    for lang, f in count.items():
        often = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        gone = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                if j - i < len(p) and 100 * a >= share * f[p[i:j]]}
        scored = []
        for p, a in often.items():
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if p not in gone:
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:most])]
    return sorted(out)


@pytest.mark.parametrize("length", [1, 2, 3, 5])
def test_index_counts_every_phrase(length):
    pick = np.random.default_rng(length)
    for _ in range(20):
        ids = np.r_[pick.integers(0, 5, 200), 0]
        wanted = Counter(tuple(ids[i:i + length].tolist()) for i in range(len(ids) - length + 1))
        words, size = PhraseIndex(ids, length).phrases(length)
        assert dict(zip(map(tuple, words.tolist()), size.tolist(), strict=True)) == {p: n for p, n in wanted.items() if 0 not in p}


def made_up_rows():
    """Texts from a few words, with fixed phrases, odd white space, nulls and a repeated row."""
    pick = random.Random(3)
    words = ["new york city", "New York", "of\tthe", "river", "É", "x\x1cy", "\xa0", "and so on", "a", "b."]
    texts = [" ".join(pick.choice(words) for _ in range(60)).replace("river river", "river;\r river") for _ in range(60)]
    return [(pick.choice(["en", None, "fr"]), t) for t in texts] + [("en", None), ("de", ""), ("en", texts[0]), ("en", texts[0]), (None, " \n\t")]


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_BYTES", 20)
    text = "one two three four five, six seven. eight nine ten eleven twelve thirteen\nfourteen"
    batch = pa.RecordBatch.from_pylist([{"lang": "en", "text": t} for t in (text, None, "", "short", "short")])
    shards = list(phrases._shards(iter([batch])))
    pieces = [p.strip() for _, shard in shards for p in re.split(b"[.,\n]", shard) if p.strip()]
    assert len(shards) > 2 and pieces == [p.strip().encode() for p in re.split("[.,\n]", text)] + [b"short", b"short"]


@pytest.mark.parametrize("longest", [3, 4])
def test_phrases_match_plain_counts(spark, longest):
    rows = made_up_rows()
    extra = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string").repartition(3)
    found = phrases.leading_phrases(phrases.bound_phrases(extra, longest), 40)
    assert sorted(map(tuple, found.collect())) == expected(rows, longest, most=40)


def test_given_documents(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    rows = spark.read.parquet(f"{tables}/documents.parquet").select("lang", "text").collect()
    assert sorted(map(tuple, collocations(spark, tables).collect())) == expected(rows)


def test_scores_are_exact_beyond_64_bits(spark):
    pick = random.Random(1)
    rows = [(a := pick.randrange(10, 10**15), pick.randrange(a, 2 * 10**15), pick.randrange(a, 2 * 10**15)) for _ in range(300)]
    found = spark.createDataFrame(rows, "a bigint, l bigint, r bigint").select("a", "l", "r", phrases.binding("a", "l", "r").alias("s"))
    assert all(r.s == 10**6 * r.a * r.a // (r.l * r.r) for r in found.collect())


def test_no_phrases(spark, no_docs):
    from pyspark.sql import functions as F

    assert phrases.bound_phrases(no_docs.withColumn("lang", F.lit("en"))).count() == 0
