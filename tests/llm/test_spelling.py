import random
import re
from collections import Counter

from epistle.llm.spelling import count_words, group_spellings


def neighbours(word, letters):
    """Every string one inserted, deleted or replaced letter away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
            | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def expected(counts, times=5):
    letters, rows, forms = sorted(set("".join(counts))), {}, {}
    for word, n in counts.items():
        near = [w for w in neighbours(word, letters) if w in counts]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= times * n else None
        rows[word] = (n, len(near), counts[best] if forms[word] else None)
    out = []
    for word, (n, n_near, form_n) in rows.items():
        root = word
        while forms[root]:
            root = forms[root]
        out.append((word, forms[word], root, n, n_near, form_n))
    return sorted(out)


def test_words_are_counted_over_whole_texts(spark, docs, rows, no_docs):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    extra = [(1, "Élan ÉLANÉ élané " * 5 + "mother Mother MOTHER mother's mother_mother"), (2, None)]
    more = docs.select("doc_id", "text").unionByName(spark.createDataFrame(extra, "doc_id bigint, text string"))
    wanted = Counter(w.translate(lower) for _, t in [*rows, *extra] for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    found = dict(map(tuple, count_words(more, letters=5, least=4).collect()))
    assert found == {w: n for w, n in wanted.items() if n >= 4 and len(w) >= 5} and found["mother"] == 6
    assert count_words(no_docs).count() == 0


def test_spellings_match_a_search_through_all_edits(spark):
    pick = random.Random(5)
    words = {"".join(pick.choice("abcdeé") for _ in range(pick.choice([1, 2, 3, 5, 6, 7]))) for _ in range(900)}
    words |= {"x" * 3000, "x" * 2999, "x" * 2998 + "y"}
    counts = {w: int(5 ** pick.uniform(1, 7)) for w in sorted(words)}
    table = spark.createDataFrame(list(counts.items()), "word string, n bigint").repartition(5)
    assert sorted(map(tuple, group_spellings(table).collect()), key=lambda r: r[0]) == expected(counts)


def test_ties_chains_and_lonely_words(spark):
    counts = {"harbour": 1000, "harbor": 200, "harbar": 40, "harbxr": 40, "harba": 8, "lonely": 9, "tied": 50, "tiea": 250, "tieb": 250}
    found = {r.word: r for r in group_spellings(spark.createDataFrame(list(counts.items()), "word string, n bigint")).collect()}
    assert (found["harba"].form, found["harba"].root) == ("harbar", "harbour")
    assert found["tied"].form == "tiea" and found["lonely"].root == "lonely" and found["lonely"].n_near == 0


def test_words_of_one_block_and_its_neighbours(spark):
    words = {f"{a}{b}{c}{d}": 5 + (ord(a) * 7 + ord(d)) % 90 for a in "afkpu" for b in "afkpu" for c in "afkpu" for d in "afkpu"}
    table = spark.createDataFrame(list(words.items()), "word string, n bigint").repartition(7)
    assert sorted(map(tuple, group_spellings(table, times=2).collect()), key=lambda r: r[0]) == expected(words, 2)


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([], "word string, n bigint")).count() == 0
