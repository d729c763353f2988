"""Training and scoring: the text layout, bad lines, jobs from text files, choice of a model."""

import pytest
from pyspark.sql import functions as F

from tessera.plans import classifiers
from tessera.session import output_path, path_tag
from tessera.sources.tables import read_table
from tessera.sources.text import VectorLines, read_lines

LAYOUT = VectorLines(size=2, keys=("a", "b"), has_label=True)


def test_rows_come_back_unchanged(spark, tmp_path):
    # Made-up keys with everything that could break a line.
    rows = [("x,y\n\"z\"", "\r", 1.0, [0.1, -0.0]), ("", None, 0.0, [5e-324, 1.7976931348623157e308]),
            ("\\N", "\u0001 %2C+", 1.0, [1.0, 2.0]), ("音 ", " ", 0.0, [3.0, 1e-7])]
    df = spark.createDataFrame(rows, "a string, b string, label double, features array<double>")
    df.select(LAYOUT.render().alias("value")).write.text(str(tmp_path / "lines"))
    got = LAYOUT.parse(read_lines(spark, str(tmp_path / "lines")))
    assert got.where("reason is not null").count() == 0
    assert sorted(map(repr, ((r.a, r.b, r.label, r.features) for r in got.collect()))) == sorted(map(repr, rows))


@pytest.mark.parametrize("line,reason", [
    ("k,l,1,2.5,3", None), ("k,l,1,2.5", "wrong number of fields"), ("k,l,1,2,3,4", "wrong number of fields"),
    ("", "wrong number of fields"), (None, "wrong number of fields"), ("k,l,1,2,", "not a finite number"),
    ("k,l,1,2,NaN", "not a finite number"), ("k,l,1,2,1e999", "not a finite number"), ("k,l,x,2,3", "not a finite number"),
    ("k,l,1, 2,3", "not a finite number"), ("k,l,1,2,3d", "not a finite number")])
def test_bad_lines_have_a_reason(spark, line, reason):
    assert LAYOUT.parse(spark.createDataFrame([(line,)], "value string")).first().reason == reason


def test_job_learns_and_scores_every_good_row(spark, odd_dir):
    got = classifiers.classifier_from_text_files(spark, odd_dir)
    samples = read_table(spark, odd_dir, "play_samples")
    good = samples.where(F.expr("size(features) = 10 and forall(features, x -> x is not null and abs(x) < double('inf') and not isnan(x))"))
    train = classifiers.ml.stratified_split(good, classifiers.SPLIT_SEED, classifiers.TRAIN_SHARE)
    others = train.where("label is null or split = 'test'")
    keys = list(classifiers.SAMPLE_KEYS)
    assert got.columns == [*keys, "prediction"]
    assert got.select(*keys).exceptAll(others.select(*keys)).count() == 0 == others.select(*keys).exceptAll(got.select(*keys)).count()
    unique = others.groupBy(*keys).agg(F.count("*").alias("n"), F.max("label").alias("label")).where("n = 1 and label is not null")
    wrong = {r.label: r.wrong for r in got.join(unique, keys).groupBy("label").agg(F.avg((F.col("prediction") != F.col("label")).cast("int")).alias("wrong")).collect()}
    assert wrong[0] + wrong[1] < 0.9
    bad = spark.read.parquet(output_path(spark, "classifier_from_text", path_tag(odd_dir), "quarantine"))
    assert bad.count() == samples.count() - good.count()


def test_one_label_cannot_be_learnt(spark, tmp_path):
    lines = spark.createDataFrame([("1," + ",".join("1" * 10),)] * 3, "value string")
    lines.write.text(str(tmp_path / "one"))
    with pytest.raises(ValueError, match="both labels"):
        classifiers.train_from_text(spark, str(tmp_path / "one"), str(tmp_path / "model"))


def test_best_classifier_scores_every_unlabelled_sample(spark, odd_dir):
    got = classifiers.best_classifier_scoring(spark, odd_dir).cache()
    samples = read_table(spark, odd_dir, "play_samples")
    keys = ["sample_id", *classifiers.SAMPLE_KEYS]
    unlabelled = samples.where("label is null").select(*keys)
    assert sorted(got.select(*keys).collect()) == sorted(unlabelled.collect())
    path = output_path(spark, "best_classifier_scoring", path_tag(odd_dir))
    errors = {r.model: r.error for r in spark.read.parquet(f"{path}/errors").collect()}
    chosen, = got.select("model", "error").distinct().collect()
    assert list(errors) and chosen.error == errors[chosen.model] == min(errors.values()) < 0.5
    # The labels depend on the features alike in both parts, so the model predicts either class.
    plain = classifiers.score_unlabelled(samples, chosen.model)
    assert sorted(plain.select("sample_id", "prediction").collect()) == sorted(got.select("sample_id", "prediction").collect())
    assert {r.prediction for r in got.collect()} == {0, 1}
    assert spark.read.parquet(f"{path}/totals").agg(F.sum("predicted")).first()[0] == got.where("prediction = 1").count()
