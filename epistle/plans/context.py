"""One job's view of the letter tables and its derived stages.

``LetterJob`` builds each stage at most once per job, from the delivered
tables in ``tables_dir``:

    corpus -> raw features -> normalised text -> trainable corpus -> vectors

Stages that several later steps read (the corpus, the normalised text, the
token lists) are written to the job's store and read back, which cuts the
lineage and lets a lost executor's work be re-read rather than recomputed.
Single-use stages stay lazy so Catalyst can prune and push down into them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistle.operators import features as feat
from epistle.sources import corpus as cp
from epistle.sources import tables
from epistle.sources.store import Store, path_exists

DEFAULT_VERSION = "v1"


class LetterJob:
    """Derived stages of one job over the tables in ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str, store: Store | None = None,
                 version: str = DEFAULT_VERSION, length_limit: int = 35000):
        self.spark = spark
        self.tables_dir = tables_dir
        self.store = store or Store.for_session(spark)
        self.version = version
        self.length_limit = length_limit

    @cached_property
    def kept(self) -> Store:
        """Results that later runs over the same tables find again: reports, models and the runs log."""
        return self.kept_store(self.spark, self.tables_dir, "results")

    @staticmethod
    def kept_store(spark: SparkSession, tables_dir: str, *purpose: str, reuse: bool = False) -> Store:
        paths = [tables.table_path(tables_dir, name) for name in ("letter_manifest", "letter_files")]
        return Store.for_inputs(spark, paths, *purpose, reuse=reuse)

    # -- inputs -------------------------------------------------------------
    @cached_property
    def manifest(self) -> DataFrame:
        return tables.read_manifest(self.spark, self.tables_dir)

    @cached_property
    def files(self) -> DataFrame:
        return tables.read_files(self.spark, self.tables_dir)

    @cached_property
    def grid(self) -> DataFrame:
        return tables.read_grid(self.spark, self.tables_dir)

    # -- corpus -------------------------------------------------------------
    @cached_property
    def _built(self) -> tuple[DataFrame, DataFrame]:
        return cp.build_corpus(self.manifest, self.files)

    @cached_property
    def corpus(self) -> DataFrame:
        """The stored corpus, partitioned by split."""
        corpus, _ = self._built
        return self.store.write_table(corpus, "corpus", partition_by=["split"]).select(*cp.CORPUS_COLUMNS)

    @cached_property
    def quarantine(self) -> DataFrame:
        _, quarantine = self._built
        return self.store.write_table(quarantine, "quarantine")

    @cached_property
    def short_corpus(self) -> DataFrame:
        return cp.drop_long_documents(self.corpus, self.length_limit)

    @cached_property
    def trainable(self) -> DataFrame:
        """Short letters whose class occurs among the train letters."""
        return self.store.write_table(cp.drop_untrainable_classes(self.short_corpus), "trainable")

    @cached_property
    def classes(self) -> list[str]:
        """Sorted training classes: model parameters, bounded by the label set."""
        rows = cp.training_classes(self.trainable).orderBy("category").collect()
        return [r.category for r in rows]

    # -- features -----------------------------------------------------------
    @cached_property
    def raw_features(self) -> DataFrame:
        return self.store.write_table(feat.extract_features(self.corpus), "raw_features")

    @cached_property
    def normalized(self) -> DataFrame:
        """``(pk_id, text_normalized)`` for every corpus letter."""
        return self.store.write_table(feat.normalize_letters(self.corpus), "normalized")

    @cached_property
    def trainable_normalized(self) -> DataFrame:
        """The trainable corpus with ``text_normalized`` (no raw text)."""
        letters = self.trainable.select("pk_id", "split", "category")
        return self.store.write_table(letters.join(self.normalized, "pk_id", "inner"), "trainable_normalized")

    def labelled(self, df: DataFrame) -> DataFrame:
        """Attach ``split`` and ``category`` of the trainable corpus to ``df``."""
        return df.join(self.trainable.select("pk_id", "split", "category"), "pk_id", "inner")

    def store_raw_features(self) -> list[str]:
        """Write each raw feature as its own keyed table under ``version``."""
        self.store.write_features(self.raw_features, feat.RAW_FEATURES, self.version)
        return list(feat.RAW_FEATURES)

    def store_normalized(self) -> None:
        self.store.write_feature(self.normalized, "text_normalized", self.version)

    def train(self, df: DataFrame) -> DataFrame:
        return df.where(F.col("split") == "train")

    def test(self, df: DataFrame) -> DataFrame:
        return df.where(F.col("split") == "test")

    # -- term statistics ----------------------------------------------------
    @cached_property
    def lower_tokens(self) -> DataFrame:
        """``(pk_id, category, tokens)`` of the lower-cased corpus texts, stored."""
        from epistle.operators import terms

        return self.store.write_table(terms.lower_tokens(self.corpus, keep=("pk_id", "category")), "lower_tokens")

    @cached_property
    def word_freq(self) -> DataFrame:
        from epistle.operators import terms

        return terms.word_frequencies(self.lower_tokens)

    @cached_property
    def bigram_freq(self) -> DataFrame:
        from epistle.operators import terms

        return self.store.write_table(terms.bigram_frequencies(self.lower_tokens), "bigram_frequencies")

    @cached_property
    def extremes(self) -> DataFrame:
        from epistle.operators import terms

        words = terms.extreme_terms(self.word_freq, 10, "word")
        # Only the all-letters counts matter here, so no per-class rows are built.
        overall = terms.bigram_frequencies(self.lower_tokens, by=None)
        bigrams = terms.extreme_terms(overall.select(F.concat_ws(" ", "w1", "w2").alias("term"), "n"), 20, "bigram")
        return words.unionByName(bigrams).persist()

    @cached_property
    def extreme_lists(self) -> dict:
        from epistle.operators import terms

        return terms.extreme_term_lists(self.extremes)

    @cached_property
    def word_hits(self) -> DataFrame:
        from epistle.operators import terms

        ex = self.extreme_lists
        return terms.frequent_word_hits(self.lower_tokens, ex.get(("word", "most"), []), ex.get(("word", "least"), []))

    @cached_property
    def bigram_hits(self) -> DataFrame:
        from epistle.operators import terms

        ex = self.extreme_lists
        return terms.frequent_bigram_hits(self.lower_tokens, ex.get(("bigram", "most"), []), ex.get(("bigram", "least"), []))

    @cached_property
    def letter_profile(self) -> DataFrame:
        """Corpus letters with split, category, file type, raw features and hit counts, stored."""
        df = (
            self.corpus.select("pk_id", "split", "category", "file_type")
            .join(self.raw_features, "pk_id", "inner")
            .join(self.word_hits, "pk_id", "inner")
            .join(self.bigram_hits, "pk_id", "inner")
        )
        return self.store.write_table(df, "letter_profile")

    @cached_property
    def phrase_flags(self) -> DataFrame:
        """Corpus letters with category, the class phrase flags and their conjunctions."""
        flags = feat.class_phrase_flags(self.corpus, keep=("pk_id", "category"))
        combined = feat.combine_flags(flags, keep=("pk_id",))
        return self.store.write_table(flags.join(combined, "pk_id", "inner"), "phrase_flags")

    # -- vectors ------------------------------------------------------------
    def vectorizer(self, feature_set: str):
        """The fitted vectorizer of a feature set, fitted on all trainable letters once."""
        from epistle.operators import vectors as vec

        cache = self.__dict__.setdefault("_vectorizers", {})
        if feature_set not in cache:
            params = vec.FEATURE_SETS[feature_set]
            docs = self.trainable_normalized
            counts = vec.letter_term_counts(docs, params, letters=docs.count(), keep=("split", "category"))
            saved = self.store.path("models", "vectorizer", feature_set)
            if self.store.reuse and path_exists(self.spark, f"{saved}/meta/_SUCCESS"):
                model = vec.TermVectorizerModel.load(self.spark, saved)
            else:
                model = vec.fit_vectorizer(docs, params, counts=counts)
            cache[feature_set] = (model, counts)
        return cache[feature_set]

    def vectors(self, feature_set: str) -> DataFrame:
        """Stored long-form vectors ``(split, pk_id, category, term, weight)`` of a feature set.

        With split and class at hand, no later step joins the letters to their many terms.
        """
        cache = self.__dict__.setdefault("_vectors", {})
        if feature_set not in cache:
            model, counts = self.vectorizer(feature_set)
            if self.store.reuse and self.store.has_vectors(feature_set):
                cache[feature_set] = self.store.read_vectors(feature_set)
                return cache[feature_set]
            model.save(self.store.path("models", "vectorizer", feature_set))
            long = model.transform_counts(counts, fitted=True)
            cache[feature_set] = self.store.write_vectors(long.select("split", "pk_id", "category", "term", "weight"), feature_set)
        return cache[feature_set]


class DeliveryJob(LetterJob):
    """The stages over a delivery as it comes: ``train_set.csv``, ``test_set.csv`` and the text files in their folders.

    The small files are read once, into a table that all stages share.
    """

    def __init__(self, spark: SparkSession, folder: str, store: Store | None = None, **options):
        super().__init__(spark, folder, store, **options)

    @cached_property
    def manifest(self) -> DataFrame:
        train, test = (tables.scan_manifest_csv(self.spark, f"{self.tables_dir}/{split}_set.csv", split) for split in ("train", "test"))
        return self.store.write_table(cp.union_splits(train, test), "delivered_manifest")

    @cached_property
    def files(self) -> DataFrame:
        lists = F.col("path").isin("train_set.csv", "test_set.csv")
        return self.store.write_table(tables.scan_text_files(self.spark, self.tables_dir).where(~lists), "delivered_files")
