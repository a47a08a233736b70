"""Model jobs: baselines, MLlib classifiers, topics, embeddings and their evaluation."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epistle.functions import text as tx
from epistle.functions.stopwords import english_stop_words_long
from epistle.operators import baselines as bl
from epistle.operators import classifiers as clf
from epistle.operators import evaluate as ev
from epistle.operators import profile as pf
from epistle.operators import vectors as vec
from epistle.operators.letter_map import map_rows
from epistle.operators.low_rank import reduce_rows, word_vectors
from epistle.operators.naive_bayes import NaiveBayesModel, fit_naive_bayes
from epistle.plans import queries as q
from epistle.plans.context import LetterJob

SEED = 7


# -- baselines ------------------------------------------------------------------


def _test_profile(job: LetterJob) -> DataFrame:
    return job.letter_profile.join(job.test(job.trainable).select("pk_id"), "pk_id", "left_semi")


def _shares(job: LetterJob) -> DataFrame:
    return pf.class_share_by_feature(q._trainable_profile(job), q.SHARE_FEATURES, job.classes)


def constant_baseline(spark: SparkSession, tables_dir: str, label: str = "RL") -> DataFrame:
    job = LetterJob(spark, tables_dir)
    return bl.constant_baseline(job.test(job.trainable), label)


def share_vote_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = LetterJob(spark, tables_dir)
    return bl.share_vote_baseline(_test_profile(job), _shares(job), job.classes)


def rule_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bl.rule_baseline(_test_profile(LetterJob(spark, tables_dir)))


def hybrid_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = LetterJob(spark, tables_dir)
    letters = _test_profile(job)
    votes = bl.share_vote_baseline(letters, _shares(job), job.classes)
    return bl.hybrid_baseline(letters, votes)


def baseline_models_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall per class and accuracy of the four baselines on the test letters."""
    job = LetterJob(spark, tables_dir)
    letters = _test_profile(job).persist()
    votes = bl.share_vote_baseline(letters, _shares(job), job.classes).persist()
    runs = {
        "constant_baseline": bl.constant_baseline(letters),
        "share_vote_baseline": votes.select("pk_id", "category", "prediction"),
        "rule_baseline": bl.rule_baseline(letters),
        "hybrid_baseline": bl.hybrid_baseline(letters, votes),
    }
    parts = []
    for name, pred in runs.items():
        recall = ev.recall_by_class(pred, job.classes)
        acc = ev.accuracy(pred).first()["accuracy"]
        parts.append(recall.select(
            F.lit(name).alias("model"), "category", "recall", F.lit(acc).cast("double").alias("accuracy")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- vector assembly ------------------------------------------------------------


def letter_vectors(job: LetterJob, feature_set: str) -> DataFrame:
    """``(pk_id, split, category, features)`` sparse vectors of one stored feature set."""
    model, _ = job.vectorizer(feature_set)
    long = job.vectors(feature_set)
    letters = job.trainable.select("pk_id", "split", "category")
    vecs = clf.assemble_sparse(long, model.vocabulary, model.vocab_size, letters)
    return letters.join(vecs, "pk_id", "inner")


def _classify(job: LetterJob, feature_set: str, estimator) -> DataFrame:
    data = letter_vectors(job, feature_set).persist()
    pred, _ = clf.fit_and_predict(estimator, clf.dealt_for_trees(job.train(data)), job.test(data), job.classes)
    return pred


def boosted_trees_classifier(spark: SparkSession, tables_dir: str, feature_set: str = "tfidf") -> DataFrame:
    job = LetterJob(spark, tables_dir)
    return _classify(job, feature_set, clf.boosted_trees(SEED))


def random_forest_classifier(spark: SparkSession, tables_dir: str, feature_set: str = "tfidf") -> DataFrame:
    job = LetterJob(spark, tables_dir)
    return _classify(job, feature_set, clf.random_forest(SEED))


def svm_classifier(spark: SparkSession, tables_dir: str, feature_set: str = "tfidf_ngram") -> DataFrame:
    """RBF-kernel support vectors, approximated by random Fourier features, one-versus-one."""
    job = LetterJob(spark, tables_dir)
    model, _ = job.vectorizer(feature_set)
    data = letter_vectors(job, feature_set)
    gamma = clf.rbf_gamma(job.train(data), model.vocab_size)
    mapped = job.store.write_table(clf.random_fourier_features(data, model.vocab_size, gamma, seed=SEED), "svm_features")
    return clf.one_vs_one_svm(job.train(mapped), job.test(mapped), job.classes)


# -- topics ---------------------------------------------------------------------


def _topics(job: LetterJob, k: int = 20, max_iter: int = 20) -> DataFrame:
    data = letter_vectors(job, "tfidf_ngram").persist()
    # Every round reads all training letters.
    lda = LDA(k=k, maxIter=max_iter, optimizer="online", subsamplingRate=1.0, seed=SEED, featuresCol="features")
    model = lda.fit(job.train(data))
    model.write().overwrite().save(job.store.path("models", "lda"))
    mixed = model.transform(data)
    arr = vector_to_array("topicDistribution")
    total = F.aggregate(arr, F.lit(0.0), lambda a, x: a + x)
    uniform = F.array_repeat(F.lit(1.0 / k), k)
    topics = F.when(total > 0, F.transform(arr, lambda x: x / total)).otherwise(uniform)
    return mixed.select("pk_id", "split", "category", topics.alias("topics"))


def lda_topic_mixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _topics(LetterJob(spark, tables_dir)).select("pk_id", "split", "topics")


def _fit_network(job: LetterJob, train: DataFrame, layers: list[int], max_iter: int):
    """A network that trains until a seeded 20% hold-out of the training letters stops improving."""
    share = ev.holdout_hash(F.lit(SEED), F.col("pk_id")) % 100
    labelled = clf.with_labels(train, job.classes)
    return clf.fit_until_held_out_worsens(layers, labelled.where(share >= 20), labelled.where(share < 20), SEED, max_iter)


def topic_network_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = LetterJob(spark, tables_dir)
    topics = _topics(job).select("pk_id", "split", "category", array_to_vector("topics").alias("features")).persist()
    net = _fit_network(job, job.train(topics), [20, 32, len(job.classes)], max_iter=1000)
    return clf.predictions_frame(net.transform(job.test(topics)), job.classes)


# -- scaled counts --------------------------------------------------------------

SCALED_TERM_PATTERN = r"[A-Za-z0-9_]{2,}"
LINE_BREAKS = "#line_breaks"


def _scaled_counts(job: LetterJob, head: int = 15000, max_features: int = 2000) -> tuple[DataFrame, list[str]]:
    """``(pk_id, term, value)`` scaled counts plus the standardised line-break count."""
    docs = job.trainable_normalized.select(
        "pk_id", "split", tx.truncate_text(F.col("text_normalized"), head).alias("text_head"))
    stop = english_stop_words_long()
    terms = F.filter(F.regexp_extract_all("text_head", F.lit(SCALED_TERM_PATTERN), F.lit(0)), lambda t: ~t.isin(stop))
    counts = docs.select("pk_id", "split", F.explode(terms).alias("term")).groupBy("pk_id", "split", "term").agg(
        F.count("*").cast("double").alias("count")).persist()
    train_counts = counts.where(F.col("split") == "train")
    n_train = job.train(job.trainable).count()
    vocab = train_counts.groupBy("term").agg(
        F.sum("count").alias("total"), F.sum(F.col("count") * F.col("count")).alias("sq")
    ).orderBy(F.col("total").desc(), F.col("term").asc()).limit(max_features)
    mean = F.col("total") / F.lit(float(n_train))
    std = F.sqrt(F.greatest(F.col("sq") / F.lit(float(n_train)) - mean * mean, F.lit(0.0)))
    vocab = vocab.select("term", F.when(std > 0, std).otherwise(F.lit(1.0)).alias("scale")).persist()
    terms_out = counts.join(F.broadcast(vocab), "term", "inner").select(
        "pk_id", "term", (F.col("count") / F.col("scale")).alias("value"))
    breaks = job.trainable.select("pk_id", "split", tx.line_break_count(F.col("text")).cast("double").alias("lb"))
    stats = breaks.where(F.col("split") == "train").agg(F.avg("lb").alias("m"), F.stddev_pop("lb").alias("s")).first()
    m, s = float(stats["m"] or 0.0), float(stats["s"] or 0.0)
    s = s if s > 0 else 1.0
    lb = breaks.select("pk_id", F.lit(LINE_BREAKS).alias("term"), ((F.col("lb") - m) / s).alias("value"))
    out = terms_out.unionByName(lb).where(F.col("value") != 0)
    names = sorted(r.term for r in vocab.select("term").collect()) + [LINE_BREAKS]
    return out, names


def scaled_count_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, _ = _scaled_counts(LetterJob(spark, tables_dir))
    return out


def _scaled_vectors(job: LetterJob) -> DataFrame:
    long, names = _scaled_counts(job)
    index = job.spark.createDataFrame([(t, i) for i, t in enumerate(names)], "term string, term_index int")
    letters = job.trainable.select("pk_id", "split", "category")
    vecs = clf.assemble_sparse(long, index, len(names), letters, value_col="value")
    return letters.join(vecs, "pk_id", "inner"), len(names)


def _scaled_network(job: LetterJob, train: DataFrame, score: DataFrame, size: int) -> DataFrame:
    return _fit_network(job, train, [size, 64, len(job.classes)], max_iter=100).transform(score)


def scaled_count_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = LetterJob(spark, tables_dir)
    data, size = _scaled_vectors(job)
    data = data.persist()
    scored = _scaled_network(job, job.train(data), job.test(data), size)
    prob = F.element_at(vector_to_array("probability"), F.col("prediction").cast("int") + 1)
    return scored.select("pk_id", "category", vec.class_of_label(job.classes, F.col("prediction")).alias("prediction"),
                         prob.alias("probability"))


# -- embeddings -----------------------------------------------------------------


def _word_vectors(job: LetterJob, size: int = 100) -> DataFrame:
    """Word vectors of all trainable letters, each being one sentence."""
    words = F.filter(F.split("text_normalized", r"\s+"), lambda w: w != "")
    return word_vectors(job.trainable_normalized.select(words.alias("words")), size)


def word_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _word_vectors(LetterJob(spark, tables_dir))


def _embedding_table(job: LetterJob, size: int = 100) -> DataFrame:
    index = vec.word_index(job.trainable_normalized)
    vectors = _word_vectors(job, size)
    zeros = F.array_repeat(F.lit(0.0).cast("float"), size)
    rows = index.join(vectors, "word", "left").select(
        "word_id", "word", F.col("vector").isNotNull().alias("has_vector"),
        F.coalesce("vector", zeros).alias("vector"))
    pad = job.spark.range(1).select(F.lit(0).cast("bigint").alias("word_id"), F.lit(None).cast("string").alias("word"),
                                    F.lit(False).alias("has_vector"), zeros.alias("vector"))
    return pad.unionByName(rows), index


def embedding_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, _ = _embedding_table(LetterJob(spark, tables_dir))
    return table


def embedding_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of frozen word vectors over each letter's non-padding ids, then a 50-unit network."""
    job = LetterJob(spark, tables_dir)
    table, index = _embedding_table(job)
    docs = job.trainable_normalized
    seqs = job.store.write_table(vec.padded_sequences(docs, index, q.default_sequence_length(job)), "sequences")
    table = job.store.write_table(table, "embedding_table")
    pooled = vec.mean_word_vectors(seqs, table, 100).select("pk_id", array_to_vector("mean").alias("features"))
    letters = job.trainable.select("pk_id", "split", "category")
    zero = array_to_vector(F.array_repeat(F.lit(0.0), 100))
    data = letters.join(pooled, "pk_id", "left").select(
        "pk_id", "split", "category", F.coalesce("features", zero).alias("features")).persist()
    net = clf.perceptron([100, 50, len(job.classes)], SEED, max_iter=100)
    pred, _ = clf.fit_and_predict(net, job.train(data), job.test(data), job.classes)
    return pred


# -- stacking -------------------------------------------------------------------


def _stratified_folds(job: LetterJob, train: DataFrame, folds: int = 2) -> DataFrame:
    """``(pk_id, fold)``: letters of each class dealt round-robin in hash order."""
    h = ev.holdout_hash(F.lit(SEED), F.col("pk_id"))
    indexed = vec.ordered_index(train.select("pk_id", "category", h.alias("h")), ["category", "h", "pk_id"], "_i")
    first = indexed.groupBy("category").agg(F.min("_i").alias("_f"))
    return indexed.join(F.broadcast(first), "category").select("pk_id", ((F.col("_i") - F.col("_f")) % folds).cast("int").alias("fold"))


def stacking_ensemble(spark: SparkSession, tables_dir: str, folds: int = 2) -> DataFrame:
    job = LetterJob(spark, tables_dir)
    classes = job.classes
    k = len(classes)
    tfidf = letter_vectors(job, "tfidf").persist()
    scaled, size = _scaled_vectors(job)
    scaled = scaled.persist()
    fold_of = _stratified_folds(job, job.train(tfidf)).persist()

    def base_probs(train_ids: DataFrame, score_ids: DataFrame) -> DataFrame:
        rf_train = clf.dealt_for_trees(tfidf.join(train_ids, "pk_id", "left_semi"))
        rf = clf.random_forest(SEED).fit(clf.with_labels(rf_train, classes))
        rf_p = rf.transform(tfidf.join(score_ids, "pk_id", "left_semi")).select(
            "pk_id", vector_to_array("probability").alias("rf"))
        nn_train = scaled.join(train_ids, "pk_id", "left_semi")
        nn = clf.perceptron([size, 64, k], SEED, max_iter=100).fit(clf.with_labels(nn_train, classes))
        nn_p = nn.transform(scaled.join(score_ids, "pk_id", "left_semi")).select(
            "pk_id", vector_to_array("probability").alias("nn"))
        return rf_p.join(nn_p, "pk_id").select("pk_id", array_to_vector(F.concat("rf", "nn")).alias("features"))

    oof = None
    for f in range(folds):
        part = base_probs(fold_of.where(F.col("fold") != f).select("pk_id"), fold_of.where(F.col("fold") == f).select("pk_id"))
        oof = part if oof is None else oof.unionByName(part)
    meta_train = oof.join(job.train(job.trainable).select("pk_id", "category"), "pk_id")
    meta = clf.LogisticRegression(family="multinomial", maxIter=200).fit(clf.with_labels(meta_train, classes))
    test_ids = job.test(job.trainable).select("pk_id")
    test_feats = base_probs(job.train(job.trainable).select("pk_id"), test_ids).join(
        job.test(job.trainable).select("pk_id", "category"), "pk_id")
    return clf.predictions_frame(meta.transform(test_feats), classes)


# -- inspection and curves --------------------------------------------------------


def project_2d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two principal components of each letter's topic mixture, with its class.

    The mixtures are 20-dimensional, so the covariance MLlib's PCA gathers is
    20 x 20 however large the vocabulary grows.
    """
    job = LetterJob(spark, tables_dir)
    data = _topics(job).select("pk_id", "split", "category", array_to_vector("topics").alias("features"))
    model = PCA(k=2, inputCol="features", outputCol="xy").fit(data)
    xy = vector_to_array("xy")
    return model.transform(data).select("pk_id", "split", "category", xy[0].alias("x"), xy[1].alias("y"))


def project_2d_neighbourhood(spark: SparkSession, tables_dir: str, directions: int = 20) -> DataFrame:
    """A point for every training letter, so that letters of like wording lie close together."""
    job = LetterJob(spark, tables_dir)
    letters = job.train(job.trainable).select("pk_id", "category")
    weights = job.vectors("tfidf").where(F.col("split") == "train")
    points = map_rows(reduce_rows(weights, "pk_id", "term", "weight", directions), "pk_id")
    return letters.join(points, "pk_id").select("pk_id", "category", "x", "y")


def _learning_curve(spark: SparkSession, tables_dir: str, score: Column, repeats: int, sizes: int) -> DataFrame:
    """``score`` of a random forest on its own letters and on held-out ones as the training set grows.

    ``score`` aggregates the columns ``label`` and ``prediction``, both class numbers.
    """
    import numpy as np

    job = LetterJob(spark, tables_dir)
    data = letter_vectors(job, "tfidf").persist()
    splits = ev.holdout_splits(job.train(job.trainable).select("pk_id"), repeats).persist()
    m = min((r["n"] for r in splits.where(F.col("role") == "fit").groupBy("seed").agg(F.count("*").alias("n")).collect()), default=0)
    points = sorted({int(v) for v in np.rint(np.linspace(1, max(m - 1, 1), sizes))}) if m else []
    labelled = clf.with_labels(data, job.classes) if m else data

    def run(seed: int, size: int):
        def fit():
            fit_ids = splits.where((F.col("seed") == seed) & (F.col("role") == "fit") & (F.col("rank") <= size)).select("pk_id")
            hold_ids = splits.where((F.col("seed") == seed) & (F.col("role") == "holdout")).select("pk_id")
            train = clf.dealt_for_trees(labelled.join(fit_ids, "pk_id", "left_semi"))
            model = clf.random_forest(SEED).fit(train)
            on_train, on_held_out = (model.transform(letters).agg(score).first()[0] for letters in (train, labelled.join(hold_ids, "pk_id", "left_semi")))
            return (seed, size, on_train, on_held_out)
        return fit

    results = clf.fit_many([run(s, n) for n in points for s in range(repeats)], parallelism=4)
    df = spark.createDataFrame(results, "seed int, size bigint, train double, test double")
    return df.groupBy("size").agg(
        F.avg("train").alias("train_mean"), F.stddev_pop("train").alias("train_std"),
        F.avg("test").alias("test_mean"), F.stddev_pop("test").alias("test_std"))


def learning_curve(spark: SparkSession, tables_dir: str, repeats: int = 5, sizes: int = 9) -> DataFrame:
    """Train and hold-out accuracy of the random forest as the training set grows."""
    right = F.avg((F.col("prediction") == F.col("label")).cast("double"))
    return _learning_curve(spark, tables_dir, F.coalesce(right, F.lit(0.0)), repeats, sizes)


def learning_curve_r2(spark: SparkSession, tables_dir: str, repeats: int = 5, sizes: int = 9) -> DataFrame:
    """The same forests as in ``learning_curve``, scored by R squared over class numbers; null where no letters can be scored."""
    return _learning_curve(spark, tables_dir, ev.r_squared(F.col("label"), F.col("prediction")), repeats, sizes)


# -- persistence ----------------------------------------------------------------


def score_with_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, save, reload in a new session and score the test letters."""
    job = LetterJob(spark, tables_dir)
    model, _ = job.vectorizer("count")
    vectors = job.vectors("count")
    letters = job.trainable.select("pk_id", "split", "category")
    train = job.train(letters)
    nb = fit_naive_bayes(job.train(vectors), train,
                         model.vocab_size, 1.0, job.classes)
    vec_path, nb_path = job.store.path("models", "saved_count_vectorizer"), job.store.path("models", "saved_naive_bayes")
    model.save(vec_path)
    nb.save(nb_path)
    # A new session reads everything it scores from the store: nothing is refitted.
    fresh = spark.newSession()
    loaded_vec = vec.TermVectorizerModel.load(fresh, vec_path)
    loaded_nb = NaiveBayesModel.load(fresh, nb_path)
    trainable = fresh.read.parquet(job.store.path("tables", "trainable"))
    normalized = fresh.read.parquet(job.store.path("tables", "normalized"))
    test = trainable.where(F.col("split") == "test").select("pk_id", "category").join(normalized, "pk_id", "inner")
    weights = loaded_vec.transform(test.select("pk_id", "text_normalized"))
    pred = loaded_nb.predict(weights, test)
    return test.select("pk_id", "category").join(pred, "pk_id", "inner")


def transform_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fitted chain: normalised text -> word counts -> idf, beside scaled layout
    features, concatenated into one vector per letter."""
    from pyspark.ml.feature import IDF, CountVectorizer, RegexTokenizer, StandardScaler, VectorAssembler

    job = LetterJob(spark, tables_dir)
    data = job.trainable_normalized.join(job.raw_features.select("pk_id", "letter_length", "word_count", "enumeration_count"), "pk_id")
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text_normalized", outputCol="words", pattern=tx.TERM_PATTERN, gaps=False),
        CountVectorizer(inputCol="words", outputCol="tf", vocabSize=5000),
        IDF(inputCol="tf", outputCol="tfidf"),
        VectorAssembler(inputCols=["letter_length", "word_count", "enumeration_count"], outputCol="layout_raw"),
        StandardScaler(inputCol="layout_raw", outputCol="layout", withMean=True, withStd=True),
        VectorAssembler(inputCols=["tfidf", "layout"], outputCol="features"),
    ])
    fitted = pipeline.fit(job.train(data))
    fitted.write().overwrite().save(job.store.path("models", "transform_chain"))
    out = fitted.transform(data)
    arr = vector_to_array("features")
    return out.select("pk_id", "split", F.size(arr).alias("size"),
                      F.size(F.filter(arr, lambda x: x != 0)).alias("nonzero"))
