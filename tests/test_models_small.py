"""Worked examples for TF-IDF, naive Bayes and the classification report."""

import math

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from epistle.operators import evaluate as ev
from epistle.operators import vectors as vec
from epistle.operators.classifiers import dealt_for_trees, fit_and_predict, random_forest, rbf_gamma
from epistle.operators.naive_bayes import fit_naive_bayes


@pytest.fixture()
def tiny(spark):
    return spark.createDataFrame(
        [(0, "a a b", "X"), (1, "a c", "X"), (2, "a c c", "Y")],
        "pk_id bigint, text_normalized string, category string",
    )


def test_tfidf_example(spark, tiny):
    model = vec.fit_vectorizer(tiny, vec.TFIDF)
    idf = {r.term: r.idf for r in model.vocabulary.collect()}
    assert idf["a"] == pytest.approx(1.0)
    assert idf["b"] == pytest.approx(1.693147, abs=1e-6)
    assert idf["c"] == pytest.approx(1.287682, abs=1e-6)
    w = {(r.pk_id, r.term): r.weight for r in model.transform(tiny).collect()}
    assert w[(0, "a")] == pytest.approx(0.763228, abs=1e-6)
    assert w[(0, "b")] == pytest.approx(0.646129, abs=1e-6)
    assert w[(1, "c")] == pytest.approx(0.789807, abs=1e-6)
    assert w[(2, "c")] == pytest.approx(0.932192, abs=1e-6)
    for pk in range(3):
        assert sum(v * v for (p, _), v in w.items() if p == pk) == pytest.approx(1.0)


def test_count_vocabulary_is_ordered(spark, tiny):
    model = vec.fit_vectorizer(tiny, vec.COUNT)
    assert [(r.term, r.term_index) for r in model.vocabulary.orderBy("term_index").collect()] == [("a", 0), ("b", 1), ("c", 2)]


def test_naive_bayes_priors_and_likelihoods(spark, tiny):
    counts = vec.letter_term_counts(tiny, vec.COUNT).select("pk_id", "term", F.col("count").cast("double").alias("weight"))
    nb = fit_naive_bayes(counts, tiny, vocab_size=3, smoothing=1.0)
    assert math.exp(nb.log_prior["X"]) == pytest.approx(2 / 3)
    assert math.exp(nb.log_prior["Y"]) == pytest.approx(1 / 3)
    # P(b | X) = 1/4 and P(c | Y) = 1/2 with smoothing 1.
    letters = spark.createDataFrame([(9, "?")], "pk_id bigint, category string")
    one_b = spark.createDataFrame([(9, "b", 1.0)], "pk_id bigint, term string, weight double")
    s = nb.scores(one_b, letters).first()
    assert s["lw_X"] == pytest.approx(math.log(2 / 3) + math.log(1 / 4))
    empty = spark.createDataFrame([], "pk_id bigint, term string, weight double")
    assert nb.predict(empty, letters).first().prediction == "X"


def test_classification_report_by_hand(spark):
    pred = spark.createDataFrame([("X", "X"), ("X", "X"), ("X", "Y"), ("Y", "Y"), ("Z", "X")], "category string, prediction string")
    rows = {r.label: r for r in ev.classification_report(pred).collect()}
    assert rows["X"].precision == pytest.approx(2 / 3) and rows["X"].recall == pytest.approx(2 / 3)
    assert rows["Y"].precision == pytest.approx(1 / 2) and rows["Y"].recall == pytest.approx(1.0)
    assert rows["Y"].f1 == pytest.approx(2 / 3)
    assert (rows["Z"].precision, rows["Z"].recall, rows["Z"].f1) == (0.0, 0.0, 0.0)
    assert rows["accuracy"].f1 == pytest.approx(3 / 5) and rows["accuracy"].support == 5
    assert rows["macro avg"].f1 == pytest.approx((2 / 3 + 2 / 3 + 0) / 3)


def test_recall_guard(spark):
    pred = spark.createDataFrame([("X", "X"), ("Y", "X")], "category string, prediction string")
    with pytest.raises(ValueError):
        ev.check_recall_classes(pred, ["X", "Y", "Z"])


def test_flag_vectors_reject_empty(spark):
    df = spark.createDataFrame([(1, True)], "pk_id bigint, f boolean")
    with pytest.raises(ValueError):
        vec.assemble_flag_vectors(df, [])


def test_ordered_index_is_dense(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).cast("string").alias("term"))
    out = vec.ordered_index(df, ["term"], "i").orderBy("term").collect()
    assert [r.i for r in out] == list(range(500))
    assert [r.term for r in out] == sorted(r.term for r in out)


def test_padded_sequences_keep_tail(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "b"), (3, "")], "pk_id bigint, text_normalized string")
    index = vec.word_index(docs)
    ids = {r.word: r.word_id for r in index.collect()}
    seqs = {r.pk_id: r.sequence for r in vec.padded_sequences(docs, index, 3).collect()}
    assert seqs[1] == [ids["b"], ids["c"], ids["d"]]
    assert seqs[2] == [0, 0, ids["b"]]
    assert seqs[3] == [0, 0, 0]


def test_network_stops_when_the_held_out_loss_stops_falling(spark):
    from pyspark.ml.linalg import Vectors

    from epistle.operators import classifiers

    rows = [(i, "ab"[i % 2], Vectors.dense([i % 2 + i % 5 / 10, 1.0])) for i in range(60)]
    data = classifiers.with_labels(spark.createDataFrame(rows, ["pk_id", "category", "features"]), ["a", "b", "c"])
    wrong = data.withColumn("label", 1 - data["label"])
    early = classifiers.fit_until_held_out_worsens([2, 3, 3], data, wrong, max_iter=40, step=2)
    late = classifiers.fit_until_held_out_worsens([2, 3, 3], data, data, max_iter=40, step=2)
    right = lambda model: model.transform(data).where("prediction = label").count()
    assert right(late) == 60
    assert early.weights != late.weights


def test_a_fold_without_the_last_class_still_knows_it(spark):
    from pyspark.ml.linalg import Vectors

    from epistle.operators import classifiers

    rows = spark.createDataFrame([(i, "ab"[i % 2], Vectors.dense([i % 2])) for i in range(8)], ["pk_id", "category", "features"])
    model = classifiers.random_forest(trees=2).fit(classifiers.with_labels(rows, ["a", "b", "c"]))
    assert model.numClasses == 3


def test_tasks_count_a_bounded_number_of_letters(spark):
    # Made-up letters.
    docs = spark.createDataFrame([(1, "train", "a b a"), (2, "test", "b c")], "pk_id bigint, split string, text_normalized string")
    counts = vec.letter_term_counts(docs, vec.COUNT, letters=500 * vec.LETTERS_PER_TASK, keep=("split",))
    assert "hashpartitioning(pk_id" in (plan := counts._jdf.queryExecution().executedPlan().toString()) and ", 500)" in plan
    model = vec.fit_vectorizer(docs, vec.COUNT, counts=counts)
    rows = [sorted(map(tuple, model.transform_counts(counts, fitted=known).collect())) for known in (False, True)]
    assert rows[0] == rows[1] == [(1, "train", "a", 2.0), (1, "train", "b", 1.0), (2, "test", "b", 1.0), (2, "test", "c", 1.0)]


def test_tokens_do_not_move_to_meet_their_stems(spark):
    from epistle.operators import features as feat

    corpus = spark.createDataFrame([(1, "Letters filed quickly"), (2, "")], "pk_id bigint, text string")
    found = feat.normalize_letters(corpus)
    assert "hashpartitioning(token" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [(1, "letter file quickli"), (2, "")]


def test_word_vectors_do_not_move_to_meet_their_words(spark):
    sequences = spark.createDataFrame([(1, [0, 0, 1, 3]), (2, [0, 2, 2, 5]), (3, [0, 0, 0, 0])], "pk_id bigint, sequence array<int>")
    table = spark.createDataFrame([(i, [float(i), float(i * i)]) for i in range(6)], "word_id bigint, vector array<float>")
    for at_once in (2, 100):
        found = vec.mean_word_vectors(sequences, table, 2, at_once)
        assert {r.pk_id: r["mean"] for r in found.collect()} == {1: [2.0, 5.0], 2: [3.0, 11.0]}
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_kernel_width_of_sparse_vectors(spark):
    rows = [(Vectors.sparse(4, [1], [2.0]),), (Vectors.sparse(4, [0, 3], [1.0, 3.0]),)]
    values = np.array([[0, 2, 0, 0], [1, 0, 0, 3]])
    assert rbf_gamma(spark.createDataFrame(rows, ["features"]), 4) == pytest.approx(1 / (4 * values.var()))


def test_trees_are_fitted_in_few_tasks_wherever_the_letters_lay(spark):
    rng = np.random.default_rng(3)
    rows = [(i, "XY"[i % 2], Vectors.dense([float(v) for v in rng.normal(i % 2, 2.0, 4)])) for i in range(60)]
    letters = spark.createDataFrame(rows, ["pk_id", "category", "features"])
    assert dealt_for_trees(letters.repartition(40)).rdd.getNumPartitions() == 1
    assert dealt_for_trees(letters.where("pk_id < 0")).count() == 0

    def predicted(parts: int) -> dict:
        train = dealt_for_trees(letters.where("pk_id < 40").repartition(parts))
        pred, _ = fit_and_predict(random_forest(trees=3), train, letters, ["X", "Y"])
        return {r.pk_id: r.prediction for r in pred.collect()}

    assert predicted(3) == predicted(7)
