"""Classifier jobs over the user-song play samples: class balance, standardization,
seeded downsampling and splits, three classifiers, and scoring of unlabelled rows.

The order of preparation is fixed: standardize (statistics of the labelled rows),
then downsample negatives, then split, then fit.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tessera.operators import evaluation as ev
from tessera.operators import ml, replay
from tessera.plans._sql import compact_date
from tessera.session import ensure_checkpoint_dir, output_path, path_tag
from tessera.sources.sinks import write_delimited, write_lines, write_table
from tessera.sources.tables import read_table
from tessera.sources.text import VectorLines, read_lines

DOWNSAMPLE_RATIO, DOWNSAMPLE_SEED = 1.0, 42
SPLIT_SEED, TRAIN_SHARE = 11, 0.8
SAMPLE_KEYS = ("user_id", "song_id", "artist_id", "ds")


def _samples(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "play_samples")


def _labelled(samples: DataFrame) -> DataFrame:
    return samples.where(F.col("label").isNotNull())


def class_balance(spark: SparkSession, base: str) -> DataFrame:
    """Counts of labels 1 and 0 and their ratio."""
    return ml.class_balance(_samples(spark, base))


def standardize_features(spark: SparkSession, base: str) -> DataFrame:
    """Every sample's features z-scored with the labelled rows' mean and sample deviation."""
    samples = _samples(spark, base)
    scaler = ml.fit_scaler(_labelled(samples))
    return scaler.transform(samples.select("sample_id", "features"))


def negative_downsample(spark: SparkSession, base: str) -> DataFrame:
    """All positives and a seeded share of negatives sized to the positives."""
    kept = ml.downsample_negatives(_labelled(_samples(spark, base)), DOWNSAMPLE_RATIO, DOWNSAMPLE_SEED)
    return kept.select("sample_id", "label")


def stratified_split(spark: SparkSession, base: str) -> DataFrame:
    """Seeded 80/20 train/test tag of every labelled sample."""
    return ml.stratified_split(_labelled(_samples(spark, base)), SPLIT_SEED, TRAIN_SHARE).select(
        "sample_id", "label", "split")


def pairwise_feature_products(spark: SparkSession, base: str) -> DataFrame:
    """All ordered pairwise products of each sample's features."""
    return _samples(spark, base).select("sample_id", ml.pairwise_products("features").alias("products"))


def _baseline_prediction() -> F.Column:
    return (F.col("features")[0] > 0).cast("int")


def classification_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Test error and accuracy of a fixed baseline (first feature above 0) on the split's test rows."""
    split = ml.stratified_split(_labelled(_samples(spark, base)), SPLIT_SEED, TRAIN_SHARE)
    test = split.where(F.col("split") == "test").withColumn("prediction", _baseline_prediction())
    return ev.classification_metrics(test)


def prepared(samples: DataFrame) -> DataFrame:
    """Labelled samples standardized, negatives downsampled, then tagged train/test."""
    labelled = _labelled(samples)
    scaled = ml.fit_scaler(labelled).transform(labelled)
    kept = ml.downsample_negatives(scaled, DOWNSAMPLE_RATIO, DOWNSAMPLE_SEED)
    return ml.stratified_split(kept, SPLIT_SEED, TRAIN_SHARE)


def fit_and_test(split: DataFrame, kind: str) -> DataFrame:
    """Fit classifier ``kind`` on the train rows and predict the test rows (0 or 1)."""
    rows = ml.to_vector(split).withColumn("y", F.col("label").cast("double"))
    train = (ml.stable_layout(rows.where(F.col("split") == "train"), ["sample_id"])
             .select("fv", "y").persist(StorageLevel.MEMORY_AND_DISK))
    model = ml.CLASSIFIERS[kind]().fit(train)
    train.unpersist()
    test = rows.where(F.col("split") == "test")
    return model.transform(test).select("sample_id", "label", F.col("prediction").cast("int").alias("prediction"))


def _classifier(spark: SparkSession, base: str, kind: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    # Checkpointed rather than cached: the returned predictions read it lazily.
    split = prepared(_samples(spark, base)).checkpoint(eager=True)
    return fit_and_test(split, kind)


def logistic_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Logistic regression without intercept or penalty: test-row predictions."""
    return _classifier(spark, base, "logistic")


def l1_logistic_classifier(spark: SparkSession, base: str) -> DataFrame:
    """L1-penalised logistic regression without intercept: test-row predictions."""
    return _classifier(spark, base, "l1")


def tree_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Depth-5 Gini decision tree: test-row predictions."""
    return _classifier(spark, base, "tree")


def classifier_evaluation(spark: SparkSession, base: str) -> DataFrame:
    """Test error and accuracy of the three classifiers on the same prepared split."""
    split = prepared(_samples(spark, base)).persist(StorageLevel.MEMORY_AND_DISK)
    parts = []
    for kind in ("logistic", "l1", "tree"):
        m = ev.classification_metrics(fit_and_test(split, kind)).first()
        parts.append((kind, m["error"], m["accuracy"]))
    split.unpersist()
    spark_ = split.sparkSession
    return spark_.createDataFrame(parts, "model string, error double, accuracy double")


def score_unlabelled(samples: DataFrame, model_kind: str) -> DataFrame:
    """Fit a classifier (``logistic``, ``l1`` or ``tree``) on all downsampled labelled samples
    and give every unlabelled one with its four keys a 0/1 ``prediction``."""
    labelled = _labelled(samples)
    scaler = ml.fit_scaler(labelled)
    kept = ml.downsample_negatives(scaler.transform(labelled), DOWNSAMPLE_RATIO, DOWNSAMPLE_SEED)
    train = (ml.stable_layout(ml.to_vector(kept), ["sample_id"])
             .withColumn("y", F.col("label").cast("double"))
             .select("fv", "y").persist(StorageLevel.MEMORY_AND_DISK))
    model = ml.CLASSIFIERS[model_kind]().fit(train)
    train.unpersist()
    unlabelled = samples.where(F.col("label").isNull())
    scored = model.transform(ml.to_vector(scaler.transform(unlabelled)))
    return scored.select("sample_id", *SAMPLE_KEYS, F.col("prediction").cast("int").alias("prediction"))


def classifier_scoring(spark: SparkSession, base: str, model_kind: str = "logistic") -> DataFrame:
    """Write the predictions of a classifier for every unlabelled sample with its four keys."""
    path = output_path(spark, "classifier_scoring", path_tag(base))
    return write_delimited(score_unlabelled(_samples(spark, base), model_kind), path)


def best_classifier_scoring(spark: SparkSession, base: str) -> DataFrame:
    """Score every unlabelled sample with the classifier of the least test error (the first
    listed on a tie), refitted on all labelled samples.

    Writes the test error of each classifier, the predictions with their keys as
    comma-separated text, and the predicted plays per artist and day.
    """
    path = output_path(spark, "best_classifier_scoring", path_tag(base))
    errors = classifier_evaluation(spark, base)
    write_table(errors.select("model", "error"), f"{path}/errors")
    tried = [(r["model"], r["error"]) for r in errors.collect()]  # three rows
    model, error = min(tried, key=lambda t: float("inf") if t[1] is None else t[1])
    scored = write_delimited(score_unlabelled(_samples(spark, base), model), f"{path}/predictions")
    write_table(scored.groupBy("artist_id", "ds").agg(F.sum("prediction").alias("predicted")), f"{path}/totals")
    return scored.select("sample_id", *SAMPLE_KEYS, F.lit(model).alias("model"), F.lit(error).cast("double").alias("error"), "prediction")


TRAINING_LINES = VectorLines(size=10, has_label=True)
SCORING_LINES = VectorLines(size=10, keys=SAMPLE_KEYS)


def train_from_text(spark: SparkSession, lines: str, model_path: str) -> DataFrame:
    """Fit the logistic classifier on the text files at ``lines`` (``TRAINING_LINES``), save it
    with its scaling at ``model_path``, and return the bad lines with their reasons.

    Features are standardized over all good lines; then negatives are thinned to about the
    number of positives by a hash of the line. Without a good line of each label there is
    nothing to learn, which is an error.
    """
    parsed = TRAINING_LINES.parse(read_lines(spark, lines))
    good = ml.to_vector(parsed.where("reason is null and label in (0, 1)"), out="raw").persist(StorageLevel.MEMORY_AND_DISK)
    balance = ml.class_balance(good).first()
    if not balance["positives"] or not balance["negatives"]:
        raise ValueError(f"training lines need both labels: {balance['positives']} positive, {balance['negatives']} negative")
    scaler = StandardScaler(withMean=True, inputCol="raw", outputCol="fv").fit(good)
    kept = ml.downsample_negatives(good, DOWNSAMPLE_RATIO, DOWNSAMPLE_SEED, key="value")
    rows = ml.stable_layout(scaler.transform(kept), ["value"]).select("fv", F.col("label").alias("y"))
    model = ml.CLASSIFIERS["logistic"]().fit(rows)
    good.unpersist()
    PipelineModel([scaler, model]).write().overwrite().save(model_path)
    reason = F.coalesce("reason", F.when(F.col("label").isin(0, 1), None).otherwise("label is not 0 or 1"))
    return parsed.select("value", reason.alias("reason")).where("reason is not null")


def score_text(spark: SparkSession, lines: str, model_path: str) -> tuple[DataFrame, DataFrame]:
    """The 0/1 ``prediction`` of the saved model for every good line of the text files at
    ``lines`` (``SCORING_LINES``) with its keys, and the bad lines with their reasons."""
    parsed = SCORING_LINES.parse(read_lines(spark, lines))
    scored = PipelineModel.load(model_path).transform(ml.to_vector(parsed.where("reason is null"), out="raw"))
    return (scored.select(*SAMPLE_KEYS, F.col("prediction").cast("int").alias("prediction")),
            parsed.where("reason is not null").select("value", "reason"))


def classifier_from_text_files(spark: SparkSession, base: str) -> DataFrame:
    """Write the samples as text files, train and save a classifier from the files alone, and
    predict the samples it was not trained on with the saved model.

    Bad lines go to a quarantine table, predictions to comma-separated files.
    """
    path = output_path(spark, "classifier_from_text", path_tag(base))
    samples = ml.stratified_split(_samples(spark, base), SPLIT_SEED, TRAIN_SHARE)
    in_training = F.col("label").isNotNull() & (F.col("split") == "train")
    write_lines(samples.where(in_training), TRAINING_LINES.render(), f"{path}/training")
    write_lines(samples.where(~in_training), SCORING_LINES.render(), f"{path}/scoring")
    untrained = train_from_text(spark, f"{path}/training", f"{path}/model")
    predictions, unscored = score_text(spark, f"{path}/scoring", f"{path}/model")
    bad = untrained.withColumn("file", F.lit("training")).unionByName(unscored.withColumn("file", F.lit("scoring")))
    write_table(bad, f"{path}/quarantine")
    return write_delimited(predictions, f"{path}/predictions")


def repeat_play_prediction(spark: SparkSession, base: str) -> DataFrame:
    """For every user and song with an action before July 2015, how likely the user plays the
    song in July or August, and whether they did. Learnt from May and June."""
    actions = read_table(spark, base, "song_actions")
    return replay.replay_scores(actions, ("2015-05-01", "2015-06-30"), "2015-07-01", "2015-08-31")


def prediction_totals(spark: SparkSession, base: str) -> DataFrame:
    """Baseline 0/1 predictions of the unlabelled samples summed per artist and day."""
    from tessera.functions.columns import parse_compact_date

    rows = _samples(spark, base).where(F.col("label").isNull())
    return (rows.groupBy("artist_id", parse_compact_date("ds").alias("ds"))
            .agg(F.sum(_baseline_prediction()).cast("long").alias("predicted"),
                 F.count(F.lit(1)).alias("rows")))


# ------------------------------------------------ DuckDB statements of the results

def _u(seed: int) -> str:
    return (f"(('0x' || substr(md5('{seed}:' || sample_id::VARCHAR), 1, 8))::UBIGINT"
            f"::DOUBLE / 4294967296.0)")


CLASS_BALANCE_SQL = """
SELECT count(*) FILTER (WHERE label = 1) AS positives,
       count(*) FILTER (WHERE label = 0) AS negatives,
       CASE WHEN count(*) FILTER (WHERE label = 0) <> 0
            THEN (count(*) FILTER (WHERE label = 1))::DOUBLE / count(*) FILTER (WHERE label = 0) END AS ratio
FROM play_samples
"""

STRATIFIED_SPLIT_SQL = f"""
SELECT sample_id, label, CASE WHEN {_u(11)} < 0.8 THEN 'train' ELSE 'test' END AS split
FROM play_samples WHERE label IS NOT NULL
"""

NEGATIVE_DOWNSAMPLE_SQL = f"""
WITH l AS (SELECT * FROM play_samples WHERE label IS NOT NULL),
c AS (SELECT count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM l)
SELECT sample_id, label FROM l, c
WHERE label = 1 OR (label = 0 AND {_u(42)} < least(1.0, pos::DOUBLE / neg))
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH t AS (
  SELECT label, (features[1] > 0)::INTEGER AS p FROM play_samples
  WHERE label IS NOT NULL AND NOT ({_u(11)} < 0.8))
SELECT avg((p <> label)::INTEGER::DOUBLE) AS error, 1 - avg((p <> label)::INTEGER::DOUBLE) AS accuracy FROM t
"""

PAIRWISE_FEATURE_PRODUCTS_SQL = """
SELECT sample_id, flatten(list_transform(features, lambda x: list_transform(features, lambda y: x * y))) AS products
FROM play_samples
"""

PREDICTION_TOTALS_SQL = f"""
SELECT artist_id, {compact_date('ds')} AS ds,
       sum((features[1] > 0)::INTEGER)::BIGINT AS predicted, count(*) AS rows
FROM play_samples WHERE label IS NULL GROUP BY artist_id, {compact_date('ds')}
"""

STANDARDIZE_FEATURES_SQL = """
WITH l AS (SELECT unnest(features) AS x, generate_subscripts(features, 1) AS i
           FROM play_samples WHERE label IS NOT NULL),
s AS (SELECT i, avg(x) AS m, stddev_samp(x) AS sd FROM l GROUP BY i),
e AS (SELECT sample_id, unnest(features) AS x, generate_subscripts(features, 1) AS i FROM play_samples)
SELECT e.sample_id,
       list(CASE WHEN s.sd > 0 THEN (e.x - s.m) / s.sd ELSE 0.0 END ORDER BY e.i) AS features
FROM e JOIN s USING (i) GROUP BY e.sample_id
"""
