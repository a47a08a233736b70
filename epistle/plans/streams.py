"""Streaming jobs over the letter-file listing: corpus upserts, features, scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistle.operators import features as feat
from epistle.operators import vectors as vec
from epistle.operators.naive_bayes import NaiveBayesModel, fit_naive_bayes
from epistle.plans.context import LetterJob
from epistle.sources import corpus as cp
from epistle.sources import tables
from epistle.sources.store import Store, is_folder, path_exists
from epistle.streaming import letters as st
from epistle.streaming.quarantine import quarantine_stream

FILES_GLOB = "letter_files.parquet"


def _job(spark: SparkSession, tables_dir: str, folder: str | None, glob: str, store: Store | None) -> LetterJob:
    """A job whose store later runs of the same stream find again, so that they go on where it stopped."""
    fixed = ["letter_manifest"] if folder else ["letter_manifest", "letter_files"]
    paths = [tables.table_path(tables_dir, name) for name in fixed]
    return LetterJob(spark, tables_dir, store=store or Store.for_inputs(spark, paths, "stream", folder or "", glob))


def _stream(job: LetterJob, folder: str | None = None, glob: str = FILES_GLOB) -> DataFrame:
    """The files of ``folder``, or those of the table of letter files, which is one file or a folder of them."""
    table = tables.table_path(job.tables_dir, "letter_files")
    if not folder and glob == FILES_GLOB and is_folder(job.spark, table):
        return st.file_stream(job.spark, table, "*")
    return st.file_stream(job.spark, folder or job.tables_dir, glob)


def incremental_letter_ingest(spark: SparkSession, tables_dir: str, folder: str | None = None,
                              glob: str = FILES_GLOB, store=None) -> DataFrame:
    """Upsert every arriving letter file into the corpus; newest file per letter wins."""
    job = _job(spark, tables_dir, folder, glob, store)
    corpus = st.UpsertTable(spark, job.store.path("stream", "corpus"))
    arrivals = st.UpsertTable(spark, job.store.path("stream", "arrivals"))
    st.ingest_stream(_stream(job, folder, glob), job.manifest, corpus, arrivals, job.store.path("stream", "checkpoints", "corpus"))
    rejects = cp.find_rejects(job.manifest, arrivals.deltas())
    rejects.write.mode("overwrite").parquet(job.store.path("stream", "quarantine"))
    return corpus.current().select(*cp.CORPUS_COLUMNS, "modified")


def streaming_quarantine(spark: SparkSession, tables_dir: str, folder: str | None = None, glob: str = FILES_GLOB, store=None) -> DataFrame:
    """Every manifest row and file that the corpus rejects so far, kept current as files arrive."""
    job = _job(spark, tables_dir, folder, glob, store)
    return quarantine_stream(_stream(job, folder, glob), job.manifest, job.store.path("stream", "rejects"),
                             job.store.path("stream", "checkpoints", "rejects")).select(*cp.QUARANTINE_COLUMNS)


def _features(paired: DataFrame) -> DataFrame:
    return paired.select("pk_id", "modified", "path", *feat.raw_feature_columns("text"))


def streaming_feature_extraction(spark: SparkSession, tables_dir: str, folder: str | None = None,
                                 glob: str = FILES_GLOB, store=None) -> DataFrame:
    """Keep each letter's raw features current as its files arrive."""
    job = _job(spark, tables_dir, folder, glob, store)
    table = st.UpsertTable(spark, job.store.path("stream", "features"))
    st.feature_stream(_stream(job, folder, glob), job.manifest, table, job.store.path("stream", "checkpoints", "features"),
                      _features)
    return table.current().select("pk_id", *feat.RAW_FEATURES)


def _saved_scorer(job: LetterJob) -> tuple[str, str]:
    """Where the count vectorizer and naive Bayes lie; they are fitted on the batch corpus unless an earlier run did."""
    vec_path, nb_path = job.store.path("models", "stream_vectorizer"), job.store.path("models", "stream_naive_bayes")
    if all(path_exists(job.spark, f"{path}/meta/_SUCCESS") for path in (vec_path, nb_path)):
        return vec_path, nb_path
    model, _ = job.vectorizer("count")
    vectors = job.vectors("count")
    letters = job.trainable.select("pk_id", "split", "category")
    train = job.train(letters)
    nb = fit_naive_bayes(job.train(vectors), train,
                         model.vocab_size, 1.0, job.classes)
    model.save(vec_path)
    nb.save(nb_path)
    return vec_path, nb_path


def stream_score_new_letters(spark: SparkSession, tables_dir: str, folder: str | None = None,
                             glob: str = FILES_GLOB, store=None, length_limit: int = 35000) -> DataFrame:
    """Score arriving letters with a saved vectorizer and model; one current prediction each."""
    job = _job(spark, tables_dir, folder, glob, store)
    vec_path, nb_path = _saved_scorer(job)
    vectorizer = vec.TermVectorizerModel.load(spark, vec_path)
    model = NaiveBayesModel.load(spark, nb_path)
    table = st.UpsertTable(spark, job.store.path("stream", "predictions"))

    def score(paired: DataFrame) -> DataFrame:
        # Older copies in the same batch lose anyway; score each letter's newest once.
        paired = st.newest_per_letter(paired).persist()
        normalized = feat.normalize_letters(paired)
        weights = vectorizer.transform(normalized)
        pred = model.predict(weights, paired)
        return paired.select("pk_id", "modified", "path", (F.length("text") < length_limit).alias("short")).join(
            pred, "pk_id", "inner")

    st.feature_stream(_stream(job, folder, glob), job.manifest, table,
                      job.store.path("stream", "checkpoints", "predictions"), score)
    return table.current().where(F.col("short")).select("pk_id", "prediction", "modified")
