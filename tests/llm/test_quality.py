import re
from collections import defaultdict

from epistle.llm import quality


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    seen = defaultdict(list)
    for i in range(len(words) - 7):
        seen[tuple(words[i:i + 8])].append(i)
    repeated = {k for at in seen.values() if len(at) > 1 for i in at for k in range(i, i + 8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), failed)


def test_counts_equal_a_plain_count(docs, rows):
    found = quality.judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                       "base_failed").collect()
    assert sorted(map(tuple, found)) == sorted((i, *counts(t)) for i, t in rows)


def test_rules_name_what_they_reject(spark):
    prose = "the boat runs under the old bridge and the light of evening is on the river for all to see again"
    texts = [(1, prose + " today"), (2, prose.replace(" ", "%%% ") + " x"), (3, prose.replace(" ", "!! ") + " x")]
    found = {r.doc_id: (r.kept, r.broken_rules) for r in quality.judge(spark.createDataFrame(texts, "doc_id int, text string"),
                                                                       min_words=5).collect()}
    assert found[1] == (True, [])
    assert "symbols_per_word" in found[2][1] and not found[2][0]
    assert found[3] == (False, ["shouts_per_word", "stop_words"])  # with its signs a word is no stop word


def test_no_rows_give_no_rows(no_docs):
    assert quality.judge(no_docs).count() == 0


def test_no_language_is_rejected_for_lack_of_a_word_list(spark):
    russian = " ".join(["лодка идёт по реке"] * 2 + [f"слово{i}" for i in range(25)])
    rows = [(lang, russian) for lang in ("ru", "en", None)]
    found = quality.judge(spark.createDataFrame(rows, "lang string, text string"), lang="lang").collect()
    assert {r.lang: r.broken_rules for r in found} == {"ru": [], None: [], "en": ["stop_words"]}
