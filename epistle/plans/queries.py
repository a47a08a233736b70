"""Named jobs over a folder of letter tables.

Each function takes a Spark session and the folder holding
``letter_manifest``, ``letter_files`` and ``experiment_grid`` and returns a
DataFrame.  Functions build the stages they need through ``LetterJob``; writes
go to a fresh store inside the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistle.functions import text as tx
from epistle.operators import evaluate as ev
from epistle.operators import features as feat
from epistle.operators import profile as pf
from epistle.operators import terms as tm
from epistle.operators import vectors as vec
from epistle.operators.naive_bayes import fit_naive_bayes
from epistle.plans.context import DeliveryJob, LetterJob
from epistle.sources import corpus as cp

# -- corpus -------------------------------------------------------------------


def ingest_letter_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus of paired letters; also writes the quarantine table."""
    job = LetterJob(spark, tables_dir)
    job.quarantine  # written beside the corpus
    return job.corpus


def corpus_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected manifest row and file, with the reason."""
    return LetterJob(spark, tables_dir).quarantine.select(*cp.QUARANTINE_COLUMNS)


def drop_long_documents(spark: SparkSession, tables_dir: str, limit: int = 35000) -> DataFrame:
    return cp.drop_long_documents(LetterJob(spark, tables_dir).corpus, limit)


def untrainable_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cp.untrainable_classes(LetterJob(spark, tables_dir).short_corpus)


def drop_untrainable_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LetterJob(spark, tables_dir).trainable.select(*cp.CORPUS_COLUMNS)


def head_letters(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    job = LetterJob(spark, tables_dir)
    return cp.head_rows(job.train(job.trainable), n).select(*cp.CORPUS_COLUMNS)


def clean_corpus_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned manifest as headed CSV and return it read back."""
    from pyspark.sql import types as T

    job = LetterJob(spark, tables_dir)
    rows = job.trainable.select(
        "pk_id", "category", "file_type", F.concat(F.col("split"), F.lit("_set/")).alias("path")
    )
    path = job.store.export_csv(rows, "clean_corpus")
    schema = T.StructType([
        T.StructField("pk_id", T.LongType()), T.StructField("category", T.StringType()),
        T.StructField("file_type", T.StringType()), T.StructField("path", T.StringType()),
    ])
    return spark.read.option("header", True).option("escape", '"').schema(schema).csv(path)


# -- scalar features ------------------------------------------------------------


def extract_raw_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw features; each is also stored as a keyed feature of the job's version."""
    job = LetterJob(spark, tables_dir)
    job.store_raw_features()
    return job.raw_features.select("pk_id", *feat.RAW_FEATURES)


def phrase_presence(spark: SparkSession, tables_dir: str, phrases: tuple[str, ...] = ("financial statements",)) -> DataFrame:
    corpus = LetterJob(spark, tables_dir).corpus
    return corpus.select("pk_id", tx.phrase_presence(F.col("text"), phrases).alias("present"))


def class_phrase_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.class_phrase_flags(LetterJob(spark, tables_dir).corpus)


def combined_phrase_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    flags = feat.class_phrase_flags(LetterJob(spark, tables_dir).corpus)
    return feat.combine_flags(flags)


def line_break_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = LetterJob(spark, tables_dir).corpus
    return corpus.select("pk_id", tx.line_break_count(F.col("text")).alias("line_breaks"))


def truncate_letters(spark: SparkSession, tables_dir: str, n: int = 15000) -> DataFrame:
    corpus = LetterJob(spark, tables_dir).corpus
    return corpus.select("pk_id", tx.truncate_text(F.col("text"), n).alias("text_head"))


def strip_non_ascii(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = LetterJob(spark, tables_dir).corpus
    return corpus.select("pk_id", tx.strip_non_ascii(F.col("text")).alias("text_ascii"))


def tokenize_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = LetterJob(spark, tables_dir).corpus
    return corpus.select("pk_id", tx.tokenize(F.col("text")).alias("tokens"))


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.remove_stop_words(LetterJob(spark, tables_dir).corpus)


def stem_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    tokens = feat.filtered_ascii_tokens(LetterJob(spark, tables_dir).corpus)
    return feat.stem_vocabulary(tokens).select("token", "stem")


def normalize_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised text of every letter, stored as a keyed feature."""
    job = LetterJob(spark, tables_dir)
    job.store_normalized()
    return job.normalized


def custom_text_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Example user feature: the number of distinct lower-cased tokens, as a typed feature.

    The function is an ordinary Column expression, so it runs in the JVM; it is
    stored like any raw feature.
    """
    job = LetterJob(spark, tables_dir)
    df = feat.custom_feature(job.corpus, "distinct_token_count",
                             lambda t: F.size(F.array_distinct(tx.tokenize(F.lower(t)))).cast("bigint"))
    job.store.write_feature(df, "distinct_token_count", job.version)
    return job.store.read_feature("distinct_token_count", job.version)


# -- corpus statistics --------------------------------------------------------


def describe_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.describe_corpus(LetterJob(spark, tables_dir).corpus)


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.class_distribution(LetterJob(spark, tables_dir).corpus)


def length_histogram(spark: SparkSession, tables_dir: str, bins: int = 100) -> DataFrame:
    return pf.feature_histogram(LetterJob(spark, tables_dir).raw_features, "letter_length", bins)


def class_feature_histograms(spark: SparkSession, tables_dir: str, bins: int = 100) -> DataFrame:
    job = LetterJob(spark, tables_dir)
    df = job.raw_features.join(job.corpus.select("pk_id", "category"), "pk_id", "inner")
    return pf.class_histograms(df, bins=bins)


def feature_density_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = LetterJob(spark, tables_dir)
    df = job.raw_features.join(job.corpus.select("pk_id", "category"), "pk_id", "inner")
    return pf.feature_density(df, "letter_length")


def length_tail_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = LetterJob(spark, tables_dir)
    df = job.corpus.select("pk_id", "category", tx.letter_length(F.col("text")).alias("letter_length"))
    return pf.length_tail_report(df)


SHARE_FEATURES = [
    "file_type", "enumeration_presence", "enumeration_repeated", "sec_header_presence", "response_presence",
    "cl_sentence_presence", "most_freq_words_count", "less_freq_bgs_count",
]


def _trainable_profile(job: LetterJob) -> DataFrame:
    return job.letter_profile.join(job.trainable.select("pk_id"), "pk_id", "left_semi")


def class_share_by_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = LetterJob(spark, tables_dir)
    return pf.class_share_by_feature(_trainable_profile(job), SHARE_FEATURES, job.classes)


def value_counts_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = LetterJob(spark, tables_dir)
    return pf.value_counts_by_class(job.letter_profile, [
        "enumeration_count", "most_freq_words_count", "less_freq_words_count", "most_freq_bgs_count",
        "less_freq_bgs_count",
    ])


def repeated_enumerations_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = LetterJob(spark, tables_dir)
    df = job.raw_features.join(job.corpus.select("pk_id", "category"), "pk_id", "inner")
    return pf.repeated_enumerations_by_class(df)


FLAG_RATE_FLAGS = list(feat.CLASS_PHRASES) + list(feat.COMBINED_FLAGS)


def flag_rate_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.flag_rate_by_class(LetterJob(spark, tables_dir).phrase_flags, FLAG_RATE_FLAGS)


ACAK_FLAGS = ["acak_defense", "acak_any_person", "acak_taking_action", "acak_12", "acak_13", "acak_123"]


def flag_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.flag_support(LetterJob(spark, tables_dir).phrase_flags, ACAK_FLAGS, "ACAK")


def feature_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = LetterJob(spark, tables_dir)
    names = job.store_raw_features()
    stored = {n: job.store.read_feature(n, job.version) for n in names}
    return pf.feature_completeness(job.corpus, stored)


def attach_feature_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store two feature versions, then load a mix of them onto the corpus."""
    job = LetterJob(spark, tables_dir)
    raw = job.raw_features
    job.store.write_feature(raw, "letter_length", "v2")
    job.store.write_feature(raw, "word_count", "v2")
    train_ids = job.train(job.corpus).select("pk_id")
    job.store.write_feature(raw.join(train_ids, "pk_id", "left_semi"), "enumeration_count", "v3")
    base = job.corpus.select("pk_id", "split", "category")
    return job.store.attach_features(base, {"letter_length": "v2", "word_count": "v2", "enumeration_count": "v3"})


def materialize_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus word frequencies, computed by the first run over these tables and read by later ones."""
    job = LetterJob(spark, tables_dir)
    found, _ = job.kept.materialize_once("word_frequencies", job.version, lambda: job.word_freq)
    return found.select("term", "n")


# -- term statistics ------------------------------------------------------------


def word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LetterJob(spark, tables_dir).word_freq


def bigram_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LetterJob(spark, tables_dir).bigram_freq.select("scope", "w1", "w2", "n")


def extreme_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LetterJob(spark, tables_dir).extremes


def frequent_word_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LetterJob(spark, tables_dir).word_hits


def frequent_bigram_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LetterJob(spark, tables_dir).bigram_hits


def top_bigrams_by_class(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return tm.top_bigrams_by_class(LetterJob(spark, tables_dir).bigram_freq, k)


# -- vectors --------------------------------------------------------------------


def count_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = LetterJob(spark, tables_dir)
    model, counts = job.vectorizer("count")
    return counts.join(model.vocabulary_for_join().select("term", "term_index"), "term", "inner").select(
        "pk_id", "term", "term_index", "count"
    )


def _tfidf(spark: SparkSession, tables_dir: str, feature_set: str) -> DataFrame:
    job = LetterJob(spark, tables_dir)
    model, counts = job.vectorizer(feature_set)
    return model.transform_counts(counts).select("pk_id", "term", "weight")


def word_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tfidf(spark, tables_dir, "tfidf")


def ngram_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tfidf(spark, tables_dir, "tfidf_ngram")


def char_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tfidf(spark, tables_dir, "tfidf_ngram_chars")


def vectorize_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the four vectorizers, store every letter's vectors by feature set and split."""
    job = LetterJob(spark, tables_dir)
    parts = []
    for fs in vec.FEATURE_SETS:
        parts.append(job.vectors(fs).select(F.lit(fs).alias("feature_set"), "split", "pk_id", "term", "weight"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def encode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = LetterJob(spark, tables_dir)
    return spark.createDataFrame(vec.encode_labels(job.classes), "category string, label int")


def binarize_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = LetterJob(spark, tables_dir)
    return vec.binarize_labels(job.trainable, job.classes)


FLAG_VECTOR_FLAGS = ["sec_header_presence", "response_presence", "enumeration_presence", "enumeration_repeated"]


def _flag_vectors(job: LetterJob, flags: list[str]) -> DataFrame:
    model, counts = job.vectorizer("count")
    indexed = counts.join(model.vocabulary_for_join().select("term", "term_index"), "term", "inner")
    flags_df = job.raw_features.join(job.trainable.select("pk_id"), "pk_id", "left_semi")
    return vec.assemble_flag_vectors(flags_df, flags, indexed)


def assemble_flag_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flag_vectors(LetterJob(spark, tables_dir), FLAG_VECTOR_FLAGS)


def word_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vec.word_index(LetterJob(spark, tables_dir).trainable_normalized)


def default_sequence_length(job: LetterJob) -> int:
    """Larger of the train and test mean letter lengths, rounded half to even."""
    lengths = job.trainable.groupBy("split").agg(F.avg(F.length("text")).alias("m")).collect()
    best = max(float(r["m"]) for r in lengths)
    return int(round(best))


def padded_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = LetterJob(spark, tables_dir)
    docs = job.trainable_normalized
    index = vec.word_index(docs)
    return vec.padded_sequences(docs, index, default_sequence_length(job))


# -- naive Bayes and reports ----------------------------------------------------


def _naive_bayes_predictions(job: LetterJob, feature_set: str = "count", smoothing: float = 1.0,
                             train_ids: DataFrame | None = None) -> DataFrame:
    vectors = job.vectors(feature_set)
    model_vec, _ = job.vectorizer(feature_set)
    letters = job.trainable.select("pk_id", "split", "category")
    train, learned = job.train(letters), job.train(vectors)
    if train_ids is not None:
        train, learned = (rows.join(train_ids, "pk_id", "left_semi") for rows in (letters, vectors))
    nb = fit_naive_bayes(learned, train,
                         model_vec.vocab_size, smoothing, job.classes)
    test = job.test(letters)
    pred = nb.predict(vectors.where(F.col("split") == "test").select("pk_id", "term", "weight"), test)
    return test.select("pk_id", "category").join(pred, "pk_id", "inner")


def naive_bayes_classifier(spark: SparkSession, tables_dir: str, feature_set: str = "count") -> DataFrame:
    return _naive_bayes_predictions(LetterJob(spark, tables_dir), feature_set)


def classify_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the test letters of a delivery in ``folder``: two CSV lists and the text files they name.

    Also writes the corpus and what did not fit into it.
    """
    job = DeliveryJob(spark, folder)
    job.quarantine
    letters = job.test(job.trainable).select("pk_id", "file_type", F.length("text").cast("bigint").alias("letter_length"))
    return letters.join(_naive_bayes_predictions(job), "pk_id").select("pk_id", "category", "file_type", "letter_length", "prediction")


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.classification_report(_naive_bayes_predictions(LetterJob(spark, tables_dir), "count"))


def flag_and_count_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes on one-hot flags followed by term counts."""
    job = LetterJob(spark, tables_dir)
    flags = FLAG_VECTOR_FLAGS
    positions = _flag_vectors(job, flags).select(
        "pk_id", F.col("position").cast("string").alias("term"), F.col("value").alias("weight")
    )
    model_vec, _ = job.vectorizer("count")
    letters = job.trainable.select("pk_id", "split", "category")
    train = job.train(letters)
    nb = fit_naive_bayes(positions.join(train.select("pk_id"), "pk_id", "left_semi"), train,
                         2 * len(flags) + model_vec.vocab_size, 1.0, job.classes)
    test = job.test(letters)
    pred = nb.predict(positions.join(test.select("pk_id"), "pk_id", "left_semi"), test)
    return test.select("pk_id", "category").join(pred, "pk_id", "inner").withColumn("model", F.lit("naive_bayes"))


def holdout_splits(spark: SparkSession, tables_dir: str, repeats: int = 5) -> DataFrame:
    job = LetterJob(spark, tables_dir)
    return ev.holdout_splits(job.train(job.trainable).select("pk_id"), repeats)


def prediction_stability(spark: SparkSession, tables_dir: str, trials: int = 10) -> DataFrame:
    """Refit naive Bayes on each seed's fit letters; collect each test letter's predictions."""
    job = LetterJob(spark, tables_dir)
    splits = ev.holdout_splits(job.train(job.trainable).select("pk_id"), trials).persist()
    parts = []
    for seed in range(trials):
        ids = splits.where((F.col("seed") == seed) & (F.col("role") == "fit")).select("pk_id")
        pred = _naive_bayes_predictions(job, "count", train_ids=ids)
        parts.append(pred.select("pk_id", F.lit(seed).alias("seed"), "prediction"))
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    grouped = allp.groupBy("pk_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("seed", "prediction"))), lambda s: s["prediction"]).alias("predictions")
    )
    return grouped.select("pk_id", "predictions", F.size(F.array_distinct("predictions")).cast("bigint").alias("n_distinct"))
