from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from epistle.operators.low_rank import reduce_rows, word_pairs, word_vectors
from epistle.sources.corpus import rank_files


def test_word_vectors_repeat_and_bring_like_words_together(spark):
    """Made-up sentences: words of the same remainder by 3 share their neighbours."""
    rows = [(i, " ".join(f"w{3 * ((i * k) % 8) + i % 3}" for k in range(1, 30)) + f" rare{i}") for i in range(60)]
    wanted = {w for w, n in Counter(w for _, text in rows for w in text.split()).items() if n >= 5}
    found = []
    for parts in (1, 3, 7):
        letters = spark.createDataFrame(rows, "pk_id bigint, text string").repartition(parts).select(F.split("text", " ").alias("words"))
        found.append({r.word: r.vector for r in word_vectors(letters, size=8).collect()})
    assert all(set(v) == wanted for v in found)
    assert found[0] == found[1] == found[2]
    unit = {w: np.array(v) / np.linalg.norm(v) for w, v in found[0].items()}
    cosines = {same: np.mean([unit[a] @ unit[b] for a in unit for b in unit if a != b and (int(a[1:]) % 3 == int(b[1:]) % 3) == same]) for same in (True, False)}
    assert cosines[True] > cosines[False] + 0.3
    alone = spark.createDataFrame([(["solo"],)] * 5, "words array<string>")
    assert [tuple(r) for r in word_vectors(alone, size=3).collect()] == [("solo", [0.0] * 3)]
    assert word_vectors(alone.limit(0), size=3).count() == 0


def test_word_pairs_equal_counting(spark):
    sentences = [list("abcab"), list("aa"), ["b"], []]
    wanted = Counter()
    for words in sentences:
        for i, a in enumerate(words):
            for j, b in enumerate(words):
                if 0 < abs(i - j) <= 3:
                    wanted[a, b] += 4 - abs(i - j)
    df = spark.createDataFrame([(s,) for s in sentences], "words array<string>")
    assert {(r.word, r.context): r.n for r in word_pairs(df, 3).collect()} == wanted


def test_reduced_rows_keep_inner_products(spark):
    pick = np.random.default_rng(3)
    rows = pick.normal(size=(40, 4)) @ pick.normal(size=(4, 300))
    cells = [(i, f"c{j}", float(v)) for i, row in enumerate(rows) for j, v in enumerate(row)]
    found = {r.id: r.vector for r in reduce_rows(spark.createDataFrame(cells, "id int, c string, v double"), "id", "c", "v", 4).collect()}
    short = np.array([found[i] for i in range(40)])
    assert np.corrcoef((short @ short.T).ravel(), (rows @ rows.T).ravel())[0, 1] > 0.97


def test_files_with_a_bad_path_have_no_rank(spark):
    rows = [("odd/a.txt", 1), ("odd/b.txt", 1), ("odd/a.txt", 1)]
    files = spark.createDataFrame(rows, "path string, day int").selectExpr("path", "timestamp_seconds(day) AS modified")
    found = rank_files(files).select("path", "file_rank").collect()
    assert sorted(map(tuple, found)) == [("odd/a.txt", None), ("odd/b.txt", None)]
