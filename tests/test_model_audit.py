"""Error totals, doubtful labels, unlabelled letters, R squared and stored stages on small made-up letters."""

import math
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from epistle.operators import evaluate as ev
from epistle.operators.naive_bayes import fit_naive_bayes
from epistle.sources.corpus import unlabelled_letters


def test_error_cube_equals_counting_each_subset(spark):
    rows = [("A", "txt", None, "A"), ("A", "txt", None, "B"), ("A", None, "x", "C"), ("B", None, None, "A"), ("B", "txt", "x", "A"), ("B", "txt", "x", "C")]
    dims = ["category", "file_type", "master_tree"]
    df = spark.createDataFrame([("s", *r) for r in rows], "feature_set string, category string, file_type string, master_tree string, prediction string")
    wanted = {}
    for size in range(4):
        for subset in combinations(range(3), size):
            for key in {tuple(r[i] if i in subset else None for i in range(3)) for r in rows}:
                inside = [r for r in rows if all(r[i] == key[i] for i in subset)]
                wrong = Counter(r[3] for r in inside if r[3] != r[0])
                mistake = min(wrong, key=lambda c: (-wrong[c], c)) if wrong else None
                wanted[",".join(dims[i] for i in subset), *key] = (len(inside), wrong.total(), wrong.total() / len(inside), mistake)
    found = {tuple(r)[1:5]: tuple(r)[5:] for r in ev.error_cube(df, dims, "feature_set").collect()}
    assert found == wanted


@pytest.mark.parametrize("pairs, wanted", [
    ([(0, 0), (1, 2), (2, 2)], 0.5), ([(1, 1), (1, 1)], 1.0), ([(1, 1), (1, 0)], 0.0), ([(1, 1)], None), ([], None), ([(0, 3), (1, 3)], 1 - 13 / 0.5)])
def test_r_squared(spark, pairs, wanted):
    df = spark.createDataFrame([(float(a), float(p)) for a, p in pairs], "actual double, predicted double")
    assert df.agg(ev.r_squared(F.col("actual"), F.col("predicted"))).first()[0] == (wanted if wanted is None else pytest.approx(wanted))


MANIFEST = "pk_id bigint, category string, master_tree string, file_type string, split string"


def _files(spark, rows):
    return spark.createDataFrame(rows, "path string, text string").select(
        "path", F.timestamp_seconds(F.lit(1)).alias("modified"), F.length("text").cast("bigint").alias("length"), "text")


def test_letters_without_a_class(spark):
    manifest = spark.createDataFrame([
        (1, "A", None, None, "train"), (2, " ", None, None, "train"), (3, "b", None, None, "train"), (3, "A", None, None, "train"), (4, "A", None, None, "test")], MANIFEST)
    files = _files(spark, [(f"{split}_set/{i}.txt", f"{split}\r\n{i}") for split, i in
                           [("train", 1), ("test", 1), ("train", 2), ("train", 3), ("test", 3), ("test", 5)]] + [("notes.txt", "")])
    found = {(r.pk_id, r.split): (r.reason, r.listed, r.text) for r in unlabelled_letters(manifest, files).collect()}
    assert found == {
        (1, "test"): ("unlisted_file", ["A"], "test\n1"), (2, "train"): ("blank_category", [], "train\n2"),
        (3, "train"): ("conflicting_manifest", ["A", "B"], "train\n3"), (3, "test"): ("conflicting_manifest", ["A", "B"], "test\n3"),
        (5, "test"): ("unlisted_file", [], "test\n5")}


def test_equal_priors(spark):
    letters = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "pk_id bigint, category string")
    vectors = spark.createDataFrame([(1, "t", 1.0)], "pk_id bigint, term string, weight double")
    assert fit_naive_bayes(vectors, letters, 1, fit_prior=False).log_prior == {"A": -math.log(2), "B": -math.log(2)}
