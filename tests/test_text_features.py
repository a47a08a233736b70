"""Edge cases of the scalar text features and the tokenizer."""

from pyspark.sql import functions as F

from epistle.functions import text as tx
from epistle.operators import features as feat


def _features(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "pk_id bigint, text string")
    return {r.pk_id: r for r in feat.extract_features(df).collect()}


def test_scalar_feature_edge_cases(spark):
    texts = [
        "",
        "1. First\n2. Second\n3. Third",
        "x\n1. One\n2.\nTwo\n1. Again",
        "x\n1. a\n01. b\n100. c\n3.d",
        "RESPONSE : ok",
        "Response: ok",
        "Division of Corporation Finance",
        "año él \U0001F600",
        "We have reviewed your filing\nand have the following comments.",
        None,
    ]
    got = _features(spark, texts)
    expect = [  # length, words, enumeration count, repeated, sec header, response, comment sentence
        (0, 0, 0, False, False, False, False),
        (27, 6, 2, False, False, False, False),
        (24, 7, 3, True, False, False, False),
        (23, 8, 2, False, False, False, False),
        (13, 3, 0, False, False, True, False),
        (12, 2, 0, False, False, False, False),
        (31, 4, 0, False, True, False, False),
        (8, 3, 0, False, False, False, False),
        (61, 10, 0, False, False, False, False),
    ]
    for i, e in enumerate(expect):
        r = got[i]
        assert (r.letter_length, r.word_count, r.enumeration_count, r.enumeration_repeated,
                r.sec_header_presence, r.response_presence, r.cl_sentence_presence) == e, i
        assert r.enumeration_presence == (r.enumeration_count > 0)
        assert r.word_density == r.letter_length / (r.word_count + 1)
    assert got[9].letter_length is None


def test_no_break_space_and_separators_split_words(spark):
    got = _features(spark, ["a b\x1cc d"])
    assert got[0].word_count == 4


def test_tokenizer(spark):
    df = spark.createDataFrame([("Form 10-K for D.C. don't, año $5 \U0001F600",), ("",)], "text string")
    rows = df.select(tx.tokenize(F.col("text")).alias("t")).collect()
    assert rows[0].t == ["Form", "10-K", "for", "D.C", ".", "don't", ",", "año", "$", "5", "\U0001F600"]
    assert rows[1].t == []


def test_stop_words_and_ascii(spark):
    df = spark.createDataFrame([(0, "The Año, of naïve Comments."), (1, "")], "pk_id bigint, text string")
    got = {r.pk_id: r.text_filtered for r in feat.remove_stop_words(df).collect()}
    assert got == {0: "año naïve comments", 1: ""}
    ascii_ = df.select(tx.strip_non_ascii(F.col("text")).alias("a")).collect()[0].a
    assert ascii_ == "The Ao, of nave Comments."


def test_lengths_around_the_limit(spark):
    from epistle.sources.corpus import drop_long_documents
    from epistle.operators.profile import length_tail_report

    texts = ["x" * 34999, "x" * 35000, "x" * 35001]
    df = spark.createDataFrame([(i, t, "RL") for i, t in enumerate(texts)], "pk_id bigint, text string, category string")
    kept = [r.pk_id for r in drop_long_documents(df).collect()]
    assert kept == [0]
    rep = length_tail_report(df.withColumn("letter_length", F.length("text")), limits=[35000]).collect()[0]
    assert rep.n_over == 1 and rep.classes == ["RL"]


def test_truncate_keeps_code_points(spark):
    df = spark.createDataFrame([("\U0001F600abc",)], "text string")
    assert df.select(tx.truncate_text(F.col("text"), 2).alias("t")).first().t == "\U0001F600a"


def test_texts_are_tokenized_once_for_the_vocabulary(spark, capsys):
    letters = spark.createDataFrame([(1, "Dear Sirs"), (2, "")], "pk_id bigint, text string").repartition(2)
    tokens = feat.filtered_ascii_tokens(letters)

    def extractions(df):
        df.explain()
        return capsys.readouterr().out.count("regexp_extract_all")

    assert extractions(feat.stem_vocabulary(tokens).select("token")) == extractions(tokens) > 0
    assert {(r.pk_id, r.text_normalized) for r in feat.normalize_letters(letters).collect()} == {(1, "dear sir"), (2, "")}
