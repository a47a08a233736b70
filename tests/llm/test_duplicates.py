import hashlib
import re
import string
from collections import defaultdict

import numpy as np
import pytest

from epistle.llm.components import connected
from epistle.llm.exact_dedup import group_equal_texts
from epistle.llm.repeated_passages import remove_repeated_passages
from epistle.llm.similar_texts import group_similar_texts
from epistle.llm.suffix_index import repeated_starts

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_equal_texts(docs, rows, no_docs):
    groups = defaultdict(list)
    for i, text in rows:
        groups[(text or "").translate(LOWER)].append(i)
    for keep, best in (("largest", max), ("smallest", min)):
        wanted = sorted((i, best(ids), len(ids), i == best(ids), hashlib.sha256(t.encode()).hexdigest())
                        for t, ids in groups.items() for i in ids)
        assert sorted(map(tuple, group_equal_texts(docs, keep).collect())) == wanted
    assert group_equal_texts(no_docs).count() == 0


def test_one_text_in_most_rows_spans_several_parts(spark):
    rows = [(i, "same text" if i % 4 else f"text {i}") for i in range(4000)]
    found = group_equal_texts(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(8)).collect()
    same = [r for r in found if r.doc_id % 4]
    assert {(r.keep_id, r.group_size) for r in same} == {(3999, 3000)} and sum(r.kept for r in found) == 1001


def similar(rows, words, percent):
    sets, reach = {}, {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
        reach[i] = i
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    reach[a] = reach[b] = min(reach[a], reach[b])
    return sorted((i, len(sets[i]), reach[i]) for i, _ in rows)


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_similar_texts(docs, rows, words, percent):
    assert sorted(map(tuple, group_similar_texts(docs, words, percent).collect())) == similar(rows, words, percent)


def test_chains_of_near_copies_are_one_component(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join(f"x{k}" if k < i else w for k, w in enumerate(words))) for i in range(0, 60, 3)]
    found = group_similar_texts(spark.createDataFrame(rows, "doc_id bigint, text string"), 3, 90).collect()
    assert sorted(map(tuple, found)) == similar(rows, 3, 90)
    assert {r.component_id for r in found} == {0}


def test_no_similar_texts_in_an_empty_table(no_docs):
    assert group_similar_texts(no_docs).count() == 0


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, 90), (90, 100), (7, 7)]
    found = dict(map(tuple, connected(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert found == {**{i: 10 for i in range(10, 61)}, 90: 90, 100: 90, 7: 7}


@pytest.mark.parametrize("length", [1, 2, 5])
def test_index_finds_every_repeated_start(length):
    pick = np.random.default_rng(length)
    for _ in range(40):
        texts = [bytes(pick.integers(97, 100, pick.integers(length, 30)).astype(np.uint8)) for _ in range(4)]
        seen = defaultdict(int)
        for t in texts:
            for i in range(len(t) - length + 1):
                seen[t[i:i + length]] += 1
        weight = np.concatenate([[1] * (len(t) - length + 1) + [0] * length for t in texts])
        wanted = [i + length <= len(t) and seen[t[i:i + length]] > 1 for t in texts for i in range(len(t) + 1)]
        data = np.frombuffer(b"".join(t + b"\xff" for t in texts), np.uint8)
        assert repeated_starts(data, length, weight).tolist() == wanted


@pytest.mark.parametrize("length", [128, 400])
def test_repeated_passages(docs, rows, no_docs, length):
    seen = defaultdict(int)
    raw = [(i, (t or "").encode()) for i, t in rows]
    for _, t in raw:
        for i in range(len(t) - length + 1):
            seen[t[i:i + length]] += 1
    wanted = []
    for doc_id, t in raw:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = bytes(np.frombuffer(t, np.uint8)[~gone[:-1]])
        wanted.append((doc_id, len(t), int(gone.sum()), int((np.diff(np.r_[0, gone]) == 1).sum()), hashlib.sha256(kept).hexdigest(), kept))
    found = [(*r[:5], bytes(r.kept_text)) for r in remove_repeated_passages(docs, length).collect()]
    assert sorted(found) == sorted(wanted)
    assert remove_repeated_passages(no_docs, length).count() == 0
