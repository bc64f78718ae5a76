"""Weekly training-set job: trimmed listings to padded id sequences with price labels.

Steps: join trimmed rows to their cleaned descriptions, split by key hash,
tokenise, count tagged tokens, build stopwords, remove them, build the capped
vocabulary, encode and pad.  Counts, stopwords and vocabulary are written,
because later steps and later runs read them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import STOP_TAG
from ..functions.text import concat_text
from ..operators import corpus as K
from ..operators import model as M
from ..operators.classify import LABELLED_COLUMNS, label_models
from ..operators.cleaning import CleaningParams, clean_listings
from ..operators.quantiles import GROUP as MODEL
from ..operators.quantiles import bounds_from_counts, price_bounds, trim_outliers, value_counts
from ..session import new_run_dir, work_dir
from ..sources.tables import SnapshotTable, list_subdirs, path_exists, write_marker
from .context import Inputs, attempt_dir, out_or_new
from .prices import cleaned_rows

KEY = ["product_domain", "product_code"]
DATASET_COLUMNS = ["product_domain", "product_code", "split", "ids", "product_price"]
SAVED = "_SAVED"
BUILD = "training_set_build/v=00000001"
"""Where a saved model keeps the pieces of its training set."""


@dataclass(frozen=True)
class TrainingParams:
    seed: int = 42
    test_share: float = 0.3
    rare_max: int = 30
    vocab_cap: int = 10657
    length: int = 150


def flagged_listings(inputs: Inputs) -> DataFrame:
    """All cleaned listings with their phone model, and whether they are ``labelled``."""
    return label_models(cleaned_rows(inputs), inputs.rules) \
        .select(*LABELLED_COLUMNS, "product_info", "labelled")


def training_pairs(flagged: DataFrame) -> DataFrame:
    """Trimmed rows joined on (domain, code) to distinct cleaned descriptions.

    ``flagged`` should be a stored copy of :func:`flagged_listings`; the labelled,
    trimmed and description sides are all derived from it.
    """
    labelled = flagged.where("labelled").select(*LABELLED_COLUMNS)
    trimmed = trim_outliers(labelled, price_bounds(labelled))
    # Dealt out by key, so that descriptions are shuffled once for both steps.
    infos = flagged.select(*KEY, "product_info").repartition(*KEY).distinct()
    return trimmed.join(infos, KEY).select(*KEY, "product_title", "product_info", "product_price")


def split_pairs(flagged: DataFrame, params: TrainingParams = TrainingParams()) -> DataFrame:
    return K.train_test_split(training_pairs(flagged), params.seed, params.test_share)


def with_text(rows: DataFrame) -> DataFrame:
    """Add ``text``, the title followed directly by the description."""
    return rows.withColumn("text", concat_text(F.col("product_title"), F.col("product_info")))


class Corpus:
    """The pieces of one training-set build, each worked out once.

    Pieces that later steps read again (cleaned listings, split pairs, counts,
    stopwords, vocabulary) are written to the ``stage`` folder
    when first needed and read back.  Listings are thus read and cleaned once
    per build, and lineage stays short if an executor is lost.  ``pairs`` are
    split pairs to use instead of those of the current listings.  What a row's title
    and description give (text and tokens) is worked out where it is needed, not stored.
    """

    def __init__(self, inputs: Inputs, params: TrainingParams = TrainingParams(), stage: str | None = None,
                 pairs: DataFrame | None = None):
        self.inputs = inputs
        self.params = params
        self.stage = stage or new_run_dir(inputs.spark, "training_steps")
        self.lexicon = inputs.table("morph_lexicon")
        self._pieces: dict[str, DataFrame] = {}
        if pairs is None:
            pairs = split_pairs(self._kept_as("cleaned", lambda: flagged_listings(inputs)), params)
        self.rows = with_text(self._kept_as("pairs", lambda: pairs.select(
            *KEY, "product_title", "product_info", "product_price", "split", F.monotonically_increasing_id().alias("row_id"))))

    def _kept_as(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._pieces:
            path = f"{self.stage}/{name}"
            build().write.mode("errorifexists").parquet(path)
            self._pieces[name] = self.inputs.spark.read.parquet(path)
        return self._pieces[name]

    def exploded(self) -> DataFrame:
        return K.exploded_lemmas(self.rows, self.lexicon)

    def tokens(self) -> DataFrame:
        per_text = K.regroup(self.exploded(), "token", "tokens")
        return K.attach_by_text(self.rows, per_text, "tokens", "string") \
            .select("product_domain", "product_code", "split", "tokens", "product_price")

    def tag_counts(self) -> DataFrame:
        return K.tag_counts(self.rows, self.lexicon)

    def token_counts(self) -> DataFrame:
        return self._kept_as("token_counts", lambda: K.lemma_counts(self.rows, self.lexicon, "train"))

    def stopwords(self) -> DataFrame:
        return self._kept_as("stopwords", lambda: K.stopwords(
            self.tag_counts(), self.token_counts(), self.inputs.rules.patterns(STOP_TAG), self.params.rare_max))

    def kept(self) -> DataFrame:
        """Exploded tokens without stopwords; each text keeps its order."""
        return self.exploded().join(self.stopwords().select("token"), "token", "left_anti")

    def without_stopwords(self) -> DataFrame:
        per_text = K.regroup(self.kept(), "token", "tokens")
        return (K.attach_by_text(self.rows, per_text, "tokens", "string")
                .withColumn("clean_text", F.array_join("tokens", " "))
                .select("product_domain", "product_code", "split", "tokens", "clean_text", "product_price"))

    def vocabulary(self) -> DataFrame:
        return self._kept_as("vocabulary", lambda: K.vocabulary(
            self.token_counts().join(self.stopwords().select("token"), "token", "left_anti"), self.params.vocab_cap))

    def dataset(self) -> DataFrame:
        self.stopwords(), self.vocabulary()
        codes = self._kept_as("codes", lambda: _codes(self.inputs, {"ids": self.stage}))
        rows = self.rows.select("row_id", *KEY, "split", "product_price", "text")
        return K.encode_rows(rows, codes, ["ids"], self.params.length) \
            .withColumn("ids", K.pad_left(F.col("ids"), self.params.length)).select(*DATASET_COLUMNS)


def _codes(inputs: Inputs, folders: dict[str, str]) -> DataFrame:
    """Ids by surface, with a column for each folder that holds a vocabulary and its stopwords."""
    read = inputs.spark.read.parquet
    words = [part.select("token", F.lit(name).alias("name"), "id") for name, folder in folders.items() for part in
             (read(f"{folder}/vocabulary"), read(f"{folder}/stopwords").withColumn("id", F.lit(0)))]
    by_token = reduce(DataFrame.unionByName, words).groupBy("token") \
        .agg(*[F.max(F.when(F.col("name") == F.lit(name), F.col("id"))).alias(name) for name in folders])
    return K.surface_codes(by_token, inputs.table("morph_lexicon"), list(folders))


def run_training_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text and price pairs of trimmed listings."""
    return Corpus(Inputs(spark, tables_dir)).rows \
        .select("product_domain", "product_code", "product_title", "product_info", "text", "product_price")


def run_train_test_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Training pairs with a seeded, order-independent 70/30 split by listing key."""
    return Corpus(Inputs(spark, tables_dir), TrainingParams(seed=seed)).rows \
        .select("product_domain", "product_code", "split", "text", "product_price")


def run_tokenize_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lemma tokens of every split training text."""
    return Corpus(Inputs(spark, tables_dir)).tokens()


def run_token_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tagged token counts over titles and descriptions of all pairs."""
    return Corpus(Inputs(spark, tables_dir)).tag_counts()


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lemma token occurrences in the train split."""
    return Corpus(Inputs(spark, tables_dir)).token_counts()


def run_build_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop-tagged tokens plus rare train tokens."""
    return Corpus(Inputs(spark, tables_dir)).stopwords()


def run_remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each row without stopwords, order and repeats kept."""
    return Corpus(Inputs(spark, tables_dir)).without_stopwords()


def run_build_vocabulary(spark: SparkSession, tables_dir: str, cap: int = 10657) -> DataFrame:
    """Capped vocabulary of frequent train tokens after stopword removal."""
    return Corpus(Inputs(spark, tables_dir), TrainingParams(vocab_cap=cap)).vocabulary()


def run_encode_pad_sequences(spark: SparkSession, tables_dir: str, length: int = 150) -> DataFrame:
    """Vocabulary ids of each row's tokens, left-padded to a fixed length."""
    return Corpus(Inputs(spark, tables_dir), TrainingParams(length=length)).dataset()


def export_training_set(spark: SparkSession, tables_dir: str, out: str,
                        params: TrainingParams = TrainingParams()) -> str:
    """Write the dataset (partitioned by split) and its side tables; return the dataset folder.

    Each export is a new snapshot.  Earlier ones are then hidden from readers, so that a trainer that is given
    ``<out>/training_set`` finds the current export only.
    """
    snap = SnapshotTable(spark, f"{out}/training_set")
    # Each attempt has a folder of its own, also after one that stopped half-way.
    attempts = [int(name[2:]) for name in list_subdirs(spark, f"{out}/training_set_build")]
    stage = f"{out}/training_set_build/v={max(attempts, default=0) + 1:08d}"
    corpus = Corpus(Inputs(spark, tables_dir), params, stage=stage)
    dataset_path = snap.write(corpus.dataset(), partition_by=["split"])
    snap.hide_earlier()
    data = spark.read.parquet(dataset_path)
    labels = data.select("product_domain", "product_code", "split", "product_price")
    labels.write.mode("errorifexists").partitionBy("split").parquet(f"{stage}/labels")
    labels.write.mode("errorifexists").option("header", "true").partitionBy("split").csv(f"{stage}/labels_csv")
    return dataset_path


def run_export_training_set(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the training set and its side tables, then read the dataset back."""
    out = out_or_new(spark, out_dir, "export_training_set")
    path = export_training_set(spark, tables_dir, out)
    return spark.read.parquet(path).select(*DATASET_COLUMNS)


def run_build_training_set(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekly job: padded id sequences with price labels, written with vocabulary, counts, stopwords and labels."""
    out = out_or_new(spark, out_dir, "build_training_set")
    return spark.read.parquet(export_training_set(spark, tables_dir, out)).select(*DATASET_COLUMNS)


def models_folder(spark: SparkSession, tables_dir: str, out_dir: str | None) -> str:
    """Where the price models of these tables are kept, in the shared work folder unless ``out_dir`` is given."""
    tables = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return out_dir.rstrip("/") if out_dir else f"{work_dir(spark)}/listing_analytics/price_models/{tables}"


def save_price_model(spark: SparkSession, tables_dir: str, models: str) -> str:
    """Fit a price model and save it beside its training set, vocabulary and stopwords; return the new folder.

    The marker comes last, so a fit that stopped half-way is never taken for a saved model.
    """
    saved = f"{models}/run={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    data = spark.read.parquet(export_training_set(spark, tables_dir, saved))
    max_id = spark.read.parquet(f"{saved}/{BUILD}/vocabulary").count() + 1
    M.fit(data.where(F.col("split") == F.lit("train")), max_id).write().save(f"{saved}/price_model")
    write_marker(spark, f"{saved}/{SAVED}")
    return saved


def saved_price_model(spark: SparkSession, tables_dir: str, models: str) -> str:
    """Folder of the newest saved price model; one is fitted only if there is none."""
    runs = [f"{models}/{name}" for name in reversed(list_subdirs(spark, models))]
    return next((run for run in runs if path_exists(spark, f"{run}/{SAVED}")), None) \
        or save_price_model(spark, tables_dir, models)


def _training_set(spark: SparkSession, saved: str) -> DataFrame:
    return SnapshotTable(spark, f"{saved}/training_set").read().select(*DATASET_COLUMNS)


def run_fit_price_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the baseline price model on the train split; report test rmse, mae, mean-baseline rmse and size.

    The fitted model and the test predictions (beside their keys) are saved.
    """
    saved = save_price_model(spark, tables_dir, models_folder(spark, tables_dir, out_dir))
    data = _training_set(spark, saved)
    predictions = M.predict(PipelineModel.load(f"{saved}/price_model"), data.where(F.col("split") == F.lit("test")))
    predictions.select("product_domain", "product_code", "product_price", "prediction") \
        .write.mode("errorifexists").parquet(f"{saved}/test_predictions")
    return M.test_metrics(spark.read.parquet(f"{saved}/test_predictions"), data.where(F.col("split") == F.lit("train")))


def _priced(inputs: Inputs, saved: str, rows: DataFrame) -> DataFrame:
    """Rows with a stored ``row_id`` and a ``text``, encoded with the vocabulary and stopwords saved with a model, and its ``prediction``."""
    folder = new_run_dir(inputs.spark, "saved_codes")
    _codes(inputs, {"ids": f"{saved}/{BUILD}"}).write.parquet(folder)
    codes = inputs.spark.read.parquet(folder)
    return M.predict(PipelineModel.load(f"{saved}/price_model"), K.encode_rows(rows, codes, ["ids"], TrainingParams.length))


def run_predict_listing_prices(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every listing that a training set of the current tables would hold (both splits) with the saved price model."""
    inputs = Inputs(spark, tables_dir)
    saved = saved_price_model(spark, tables_dir, models_folder(spark, tables_dir, out_dir))
    return _priced(inputs, saved, Corpus(inputs).rows.drop("product_title", "product_info")).select(
        "product_domain", "product_code", "split", "product_price", F.col("prediction").alias("predicted_price"))


def run_price_listings_on_sale(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """What the saved price model expects for listings still on sale, beside what their sellers ask.

    Listings are cleaned and labelled like sold ones, and their texts encoded
    with the vocabulary and stopwords saved with the model.  The price depends
    on the text alone; a text without known words gets the model's base price.
    """
    inputs = Inputs(spark, tables_dir)
    saved = saved_price_model(spark, tables_dir, models_folder(spark, tables_dir, out_dir))
    on_sale = inputs.table("listing_master").where(~F.col("product_state"))
    cleaned = clean_listings(on_sale, inputs.rules, CleaningParams(require_sold=False))
    folder = new_run_dir(spark, "price_listings_on_sale")
    label_models(cleaned, inputs.rules).where("labelled") \
        .select(*KEY, "phone_model_name", "product_title", "product_info", "product_price",
                F.monotonically_increasing_id().alias("row_id")).write.parquet(folder)
    rows = with_text(spark.read.parquet(folder)).drop("product_title", "product_info")
    return _priced(inputs, saved, rows).select(
        "product_domain", "product_code", "phone_model_name", "product_price", F.col("prediction").alias("predicted_price"))


def backtest_rows(rows: DataFrame, weeks: list[dt.date], out: str) -> DataFrame:
    """Labelled ``rows`` that take part in a week's backtest: ``trains`` lists the weeks they train for, ``tests`` says
    whether they lie within the bounds of their own.

    A week's bounds come from earlier rows.  Prices are counted once for all weeks.
    """
    spark, price = rows.sparkSession, F.col("product_price").cast("double")
    later = F.filter(F.array(*[F.lit(w) for w in weeks]), lambda w: w > F.col("week_start"))
    counts = value_counts(rows, [MODEL, "week_start"]).withColumn("week", F.explode(later)) \
        .groupBy("week", MODEL, "_v").agg(F.sum("_n").alias("_n"))
    bounds_from_counts(counts, ["week", MODEL]).groupBy(F.col(MODEL).alias("_model")) \
        .agg(F.collect_list(F.struct("week", "lower", "upper")).alias("_bounds")).write.parquet(f"{out}/bounds")
    within = F.filter("_bounds", lambda b: (b.week >= F.col("week_start")) & (price >= b.lower) & (price <= b.upper)).week
    return rows.join(spark.read.parquet(f"{out}/bounds"), F.col(MODEL).eqNullSafe(F.col("_model"))) \
        .withColumn("_within", within).where(F.size("_within") > 0) \
        .withColumn("trains", F.array_sort(F.filter("_within", lambda w: w > F.col("week_start")))) \
        .withColumn("tests", F.array_contains("_within", F.col("week_start"))) \
        .select("row_id", *KEY, "product_title", "product_info", "product_price", "week_start", "trains", "tests")


def backtest_words(inputs: Inputs, rows: DataFrame, folders: dict[dt.date, str], out: str) -> None:
    """Write the stopwords and vocabulary of each week, from the rows that train for it, to its folder.

    Tokens are counted once for all weeks, by the weeks that their row trains for.
    """
    spark, params, lexicon = inputs.spark, TrainingParams(), inputs.table("morph_lexicon")
    text = [F.struct(F.lit(whole).alias("whole"), F.col(c).alias("text"))
            for whole, c in ((True, "text"), (False, "product_title"), (False, "product_info"))]
    with_text(rows.where(F.size("trains") > 0)).select("trains", F.explode(F.array(*text)).alias("t")) \
        .select("trains", "t.whole", F.explode(K.raw_tokens(F.col("t.text"))).alias("surface")) \
        .groupBy("trains", "whole", "surface").agg(F.count("*").alias("count")).write.parquet(f"{out}/surface_counts")
    counts = spark.read.parquet(f"{out}/surface_counts")
    for week, folder in folders.items():
        ours = counts.where(F.array_contains("trains", F.lit(week)))
        tagged = K.tagged(ours.where("not whole").select(F.col("surface").alias("token"), "count"), lexicon)
        K.counts_of_lemmas(ours.where("whole"), lexicon).write.parquet(f"{folder}/token_counts")
        tokens = spark.read.parquet(f"{folder}/token_counts")
        K.stopwords(tagged, tokens, inputs.rules.patterns(STOP_TAG), params.rare_max).write.parquet(f"{folder}/stopwords")
        K.vocabulary(tokens.join(spark.read.parquet(f"{folder}/stopwords"), "token", "left_anti"), params.vocab_cap) \
            .write.parquet(f"{folder}/vocabulary")


def backtest_week(train: DataFrame, test: DataFrame, max_id: int, folder: str) -> tuple[int, int, float | None, float | None]:
    """Train on rows with ``ids`` up to ``max_id`` and predict the others, keeping model and predictions in ``folder``.

    Returns the numbers of training and test rows, and the errors of the model and of the mean training price.
    """
    n_train, n_test = train.count(), test.count()
    if not n_train or not n_test:
        return n_train, n_test, None, None
    if max_id == 1:
        # No word is frequent enough yet, so the mean is all there is to learn.
        priced = test.join(train.agg(F.avg(F.col("product_price").cast("double")).alias("prediction")))
    else:
        M.fit(train, max_id).write().save(f"{folder}/price_model")
        priced = M.predict(PipelineModel.load(f"{folder}/price_model"), test)
    priced.select(*KEY, "product_price", "prediction").write.parquet(f"{folder}/test_predictions")
    errors = dict(map(tuple, M.test_metrics(train.sparkSession.read.parquet(f"{folder}/test_predictions"), train).collect()))
    return n_train, n_test, errors["rmse"], errors["baseline_rmse"]


def run_backtest_price_model(spark: SparkSession, tables_dir: str, n_weeks: int = 4, out_dir: str | None = None) -> DataFrame:
    """Error of a price model trained on the past in each of the latest ``n_weeks`` weeks, beside the mean's.

    Weeks begin on Monday.  Bounds, stopwords, vocabulary and model of a week come from earlier rows only, and listings
    that also train are not tested.  Models and test predictions are kept in a folder for each week.  The weeks share
    most of their rows, so these are cleaned, counted and encoded once, with an id column for each week.
    """
    out = attempt_dir(out_or_new(spark, out_dir, "backtest_price_model"))
    inputs = Inputs(spark, tables_dir)
    day = F.to_date("product_date")
    flagged_listings(inputs).where("labelled").withColumn("week_start", F.date_sub(day, F.weekday(day))) \
        .withColumn("row_id", F.monotonically_increasing_id()).write.parquet(f"{out}/labelled")
    labelled = spark.read.parquet(f"{out}/labelled")
    weeks = [r[0] for r in labelled.select("week_start").distinct().orderBy(F.desc("week_start")).limit(n_weeks).collect()]
    results = []
    if weeks:
        folders = {week: f"{out}/weeks/{week}" for week in weeks}
        backtest_rows(labelled, weeks, out).write.parquet(f"{out}/rows")
        rows = spark.read.parquet(f"{out}/rows")
        backtest_words(inputs, rows, folders, out)
        names = {week: f"ids_{week:%Y%m%d}" for week in weeks}
        _codes(inputs, {names[week]: folder for week, folder in folders.items()}).write.parquet(f"{out}/codes")
        texts = with_text(rows).select("row_id", *KEY, "product_price", "week_start", "trains", "tests", "text")
        K.encode_rows(texts, spark.read.parquet(f"{out}/codes"), list(names.values()), TrainingParams.length) \
            .write.parquet(f"{out}/encoded")
        encoded = spark.read.parquet(f"{out}/encoded")
        trained = encoded.where(F.size("trains") > 0).select(*KEY, F.explode("trains").alias("week_start"))
        encoded.where("tests").join(trained, [*KEY, "week_start"], "left_anti").write.parquet(f"{out}/test_rows")
        tested = spark.read.parquet(f"{out}/test_rows")
        for week, folder in folders.items():
            columns = [*KEY, "product_price", F.col(names[week]).alias("ids")]
            results.append((week, *backtest_week(
                encoded.where(F.array_contains("trains", F.lit(week))).select(*columns),
                tested.where(F.col("week_start") == F.lit(week)).select(*columns),
                spark.read.parquet(f"{folder}/vocabulary").count() + 1, folder)))
    return spark.createDataFrame(results, "week_start date, n_train long, n_test long, rmse double, baseline_rmse double")
