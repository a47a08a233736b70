import random

import pytest
from pyspark.sql import functions as F

from epistle.llm import language, mixing

SOUNDS = {"aa": "ba na mo li ru".split(), "bb": "xik trø zeg våk sti".split()}


def text(lang, seed, n=30):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SOUNDS[lang], k=3)) for _ in range(n))


def test_languages_of_unseen_texts(spark, docs, no_docs):
    labelled = [(i, text(lang, i), lang) for i, lang in enumerate(["aa", "bb"] * 30)] + [(900, None, "aa"), (901, "x", None)]
    model = language.train(spark.createDataFrame(labelled, "doc_id bigint, text string, lang string"))
    new = [(i, text(lang, 1000 + i, 8)) for i, lang in enumerate(["aa", "bb"] * 20)] + [(99, None), (98, "12 + 3"), (97, "")]
    found = {r.doc_id: r for r in language.identify(spark.createDataFrame(new, "doc_id bigint, text string"), model).collect()}
    assert all(found[i].lang_pred == ("aa", "bb")[i % 2] and found[i].score > 0.9 for i in range(40))
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (97, 98, 99))
    assert language.identify(docs, model).count() == docs.count()
    assert language.identify(no_docs, model).count() == 0
    assert language.train(no_docs.withColumn("lang", F.lit("aa"))) is None


def test_code_lengths_are_those_of_the_chances(spark):
    rows = spark.createDataFrame([(1, "abab", "aa"), (2, "cccc", "bb")], "doc_id bigint, text string, lang string")
    model = language.train(rows)
    context = model.contexts[1].tolist().index(ord("a"))
    bits = model.bits[1][context][:, model.languages.index("aa")]
    # "a" was followed by "b" twice: 2 of 3 shares, and the third is the escape.
    assert 2 ** -bits[model.letters[ord("b")]] == pytest.approx(2 / 3)


def test_mixing_reaches_the_targets(spark):
    pick = random.Random(1)
    rows = []
    for i in range(400):
        kind = ("good", "poor")[i % 4 == 0]
        rows.append((i, " ".join(pick.choices({"good": "river stone light".split(), "poor": "buy now cheap".split()}[kind], k=20)), kind))
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", "good")], "doc_id bigint, text string, domain string")
    labels = table.select("doc_id", "domain").where("doc_id < 200")
    found = mixing.mix(table.drop("domain"), labels, {"good": 0.9, "poor": 0.1}).join(table.select("doc_id", "domain"), "doc_id")
    shares = {r.domain: r.n for r in found.groupBy("domain").agg(F.sum(F.col("rate") * F.col("n_words")).alias("n")).collect()}
    assert shares["poor"] / (shares["good"] + shares["poor"]) == pytest.approx(0.1, abs=0.01)
    assert found.where("rate < 0").isEmpty() and found.count() == 402


@pytest.mark.parametrize("target", [0.05, 0.01, 0.3])
def test_the_copies_reach_the_targets_too(spark, target):
    """A third of all words belongs to the domain that must shrink."""
    chances = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit(100).cast("bigint").alias("n_words"), F.when(
        F.col("id") % 3 == 0, F.array(F.lit(0.01), F.lit(0.99))).otherwise(F.array(F.lit(0.99), F.lit(0.01))).alias("chances"))
    found = mixing.fit_rates(chances, ["good", "poor"], {"good": 1 - target, "poor": target})
    used = F.col("n_words") * mixing.copies(F.col("rate"), F.col("doc_id"))
    good, poor = found.agg(*[F.sum(used * F.get("chances", F.lit(i))) for i in range(2)]).first()
    assert poor / (good + poor) == pytest.approx(target, rel=0.1)


def test_a_domain_with_hardly_any_words_changes_nothing_else(spark):
    """One short text of a wanted domain must neither repeat other texts nor drop clean ones."""
    rows = [(i, 1000, [0.98, 0.001, 0.019]) for i in range(200)] + [(i, 1000, [0.05, 0.0, 0.95]) for i in range(200, 240)]
    chances = spark.createDataFrame([*rows, (300, 20, [0.8, 0.15, 0.05])], "doc_id bigint, n_words bigint, chances array<double>")
    found = mixing.fit_rates(chances, ["good", "poor", "toxic"], {"good": 0.94, "poor": 0.03, "toxic": 0.03})
    rates = {r.doc_id: r.rate for r in found.collect()}
    assert all(0.95 <= rates[i] <= 1 for i in [*range(200), 300])
    assert all(0 <= rates[i] < 0.5 for i in range(200, 240))


def test_a_rare_domain_is_repeated_up_to_its_bound(spark):
    rows = [(i, 100, [1.0, 0.0]) for i in range(90)] + [(i, 100, [0.0, 1.0]) for i in range(90, 100)]
    chances = spark.createDataFrame(rows, "doc_id bigint, n_words bigint, chances array<double>")
    for most, expected in ((1.0, 1.0), (2.0, 2.0), (5.0, 3.0)):
        rates = {r.doc_id: r.rate for r in mixing.fit_rates(chances, ["a", "b"], {"a": 0.75, "b": 0.25}, most=most).collect()}
        assert rates[0] == pytest.approx(1, abs=0.01) and rates[95] == pytest.approx(expected, abs=0.02)
