"""Browsing-history reports against SQL, and the classifier by its behaviour."""

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import classify as K
from cohortlens.plans import visits as V
from cohortlens.plans.models import load_model
from cohortlens.sources.schemas import VISITS_SCHEMA

CASES = [
    ("visit_domains", V.visit_domains_from_tables),
    ("visit_domains_heuristic", V.visit_domains_heuristic_from_tables),
    ("domain_profiles", V.domain_profiles_from_tables),
    ("user_visit_summary", V.user_visit_summary_from_tables),
    ("domain_counts", V.domain_counts_from_tables),
    ("label_index", V.label_index_from_tables),
    ("segment_domain_relevance", V.segment_domain_relevance_from_tables),
    ("domain_segment_distribution", V.domain_segment_distribution_from_tables),
    ("visit_validation_report", V.visit_validation_report_from_tables),
]


def _users(spark, rows):
    return spark.createDataFrame(rows, VISITS_SCHEMA)


def test_profiles_merge_split_users_and_drop_repeats(spark):
    a = [("http://b.org/", 2), ("ftp://x.org/", 1), (None, 3)]
    rows = [("u1", "F:18-24", a), ("u1", "F:18-24", a), ("u1", None, [("http://a.org/", 5)]),
            ("u2", None, None), ("u3", "M:>=55", []), ("u4", "M:25-34", [("http://c.org", None)])]
    got = {r.uid: (r.gender_age, r.domains) for r in V.domain_profiles(_users(spark, rows)).collect()}
    assert got == {"u1": ("F:18-24", ["a.org", "b.org"]), "u2": (None, []), "u3": ("M:>=55", []),
                   "u4": ("M:25-34", ["c.org"])}
    report = dict(V.visit_validation_report(_users(spark, rows)).collect())
    assert report == {"repeated_row": 1, "null_visits": 1, "empty_visits": 1, "null_label": 2, "split_user": 2,
                      "null_url": 2, "null_timestamp": 1, "no_domain": 2}
    quarantine = {(r.uid, r.check): r.copies for r in V.visit_quarantine(_users(spark, rows)).collect()}
    assert quarantine[("u1", "repeated_row")] == 1 and quarantine[("u2", "null_visits")] == 1


def test_reports_move_no_whole_histories(spark, sf001):
    for report in (V.user_visit_summary_from_tables, V.domain_counts_from_tables, V.label_index_from_tables,
                   V.segment_domain_relevance_from_tables, V.domain_segment_distribution_from_tables):
        plan = report(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert "collect_" not in plan


def test_domain_counts_sum_to_profile_lengths(spark, sf001):
    profiles = V.profiles_from_tables(spark, sf001).where("gender_age IS NOT NULL")
    lengths = {r.uid: len(r.domains) for r in profiles.collect() if r.domains}
    sums = {r.uid: r.s for r in V.domain_counts(spark.read.parquet(f"{sf001}/user_visits.parquet")).groupBy("uid").agg(F.sum("n").alias("s")).collect()}
    assert sums == lengths


@pytest.fixture(scope="module")
def trained(spark, sf001, tmp_path_factory):
    return K.train_from_tables(spark, sf001, str(tmp_path_factory.mktemp("model") / "segments"))


def test_classifier_quality_and_labels(spark, sf001, trained):
    profiles = V.profiles_from_tables(spark, sf001).where("gender_age IS NOT NULL")
    train = profiles.where(~K.is_held_out())
    assert train.count() >= 150
    labels = {r[0] for r in train.select("gender_age").distinct().collect()}
    preds = trained.predictions.collect()
    assert {r.gender_age for r in preds} <= labels
    assert len(preds) == trained.held_out.count()
    report = K.classifier_evaluation(trained.held_out, trained.predictions).collect()
    correct, support = sum(r.correct for r in report), sum(r.support for r in report)
    assert correct / support >= 0.5
    assert all(r.correct <= r.support and r.correct <= r.predicted for r in report)


def test_model_round_trip_and_batch_law(spark, trained):
    before = {r.uid: r.gender_age for r in trained.predictions.collect()}
    reloaded = load_model(spark, trained.model_path)
    after = {r.uid: r.gender_age for r in K.predict(reloaded, trained.held_out).collect()}
    assert after == before
    # A made-up unlabelled user who visited exactly what a held-out user visited.
    donor = trained.held_out.orderBy("uid").first()
    twin = spark.createDataFrame([("twin", None, donor.domains), ("blank", None, []),
                                  ("stranger", None, ["never-seen.example"])],
                                 "uid string, gender_age string, domains array<string>")
    got = {r.uid: r.gender_age for r in K.predict(reloaded, twin).collect()}
    assert got["twin"] == before[donor.uid]
    assert got["blank"] == got["stranger"]


def test_prediction_mix_counts_and_shares(spark, sf001, trained):
    profiles = V.profiles_from_tables(spark, sf001)
    unlabelled = profiles.where("gender_age IS NULL")
    scored = K.predict(load_model(spark, trained.model_path), unlabelled)
    mix = K.segment_prediction_mix(profiles.where("gender_age IS NOT NULL"), scored).collect()
    assert sum(r.predicted_users for r in mix) == unlabelled.count()
    assert sum(r.labelled_users for r in mix) == profiles.where("gender_age IS NOT NULL").count()
    assert abs(sum(r.labelled_share for r in mix) - 1) < 1e-9
    assert abs(sum(r.predicted_share for r in mix if r.predicted_share is not None) - 1) < 1e-9


def test_tuning_counts_equal_plain_pipelines_per_fold(spark, sf001, tmp_path):
    path = str(tmp_path / "model")
    profiles = V.domain_profiles(spark.read.parquet(f"{sf001}/user_visits.parquet")).persist()
    rows = {r.reg_param: r for r in K.tune_segment_classifier(profiles, path).collect()}
    users = profiles.where(F.col("gender_age").isNotNull() & ~K.is_held_out()).withColumn("fold", K.tuning_fold())
    correct = 0
    for fold in range(K.FOLDS):
        train, test = users.where(F.col("fold") != fold), users.where(F.col("fold") == fold)
        n_domains = train.select(F.explode("domains")).distinct().count()
        model = K.segment_pipeline(K.training_labels(train), n_domains, reg_param=0.01).fit(train)
        guessed = K.predict(model, test).withColumnRenamed("gender_age", "guess")
        correct += test.join(guessed, "uid").where("guess = gender_age").count()
    assert rows[0.01].correct == correct
    assert {r.n_users for r in rows.values()} == {users.count()}
    chosen = [r for r in rows.values() if r.chosen]
    assert [(r.correct, r.reg_param) for r in chosen] == [max((r.correct, r.reg_param) for r in rows.values())]
    assert load_model(spark, path).stages[2].getRegParam() == chosen[0].reg_param
    profiles.unpersist()


def test_tuning_without_training_users(spark, tmp_path):
    none = spark.createDataFrame([], "uid string, gender_age string, domains array<string>")
    rows = K.tune_segment_classifier(none, str(tmp_path / "model")).collect()
    assert [(r.n_users, r.correct) for r in rows] == [(0, 0)] * 4 and sum(r.chosen for r in rows) == 1
