"""Audience classifier: predict a user's gender-age label from visited domains.

Training uses Spark ML end to end: a ``CountVectorizer`` learns the domain
vocabulary of the training users, a ``StringIndexer`` numbers the labels (most
frequent first), a multinomial ``LogisticRegression`` with L2 regularisation is
fitted, and an ``IndexToString`` maps predictions back to label text.  The
whole pipeline is saved as one ``PipelineModel``, so batch and stream scoring
load the vocabulary and label mapping together with the weights.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.plans.models import load_model, save_model
from cohortlens.plans.visits import domain_profiles
from cohortlens.session import materialized, scratch_path
from cohortlens.sources.tables import read_table, spread

LABEL = "gender_age"
MAX_ITER = 10
REG_PARAM = 0.001
HELD_OUT_DIGITS = ("0", "1", "2", "3")
REG_PARAMS = (0.0001, 0.001, 0.01, 0.1)
FOLDS = 3


def is_held_out(uid: Column | str = "uid") -> Column:
    """Held-out users: uid ending in 0, 1, 2 or 3."""
    u = F.col(uid) if isinstance(uid, str) else uid
    return F.substring(u, -1, 1).isin(*HELD_OUT_DIGITS)


def segment_pipeline(labels: list[str], n_domains: int, max_iter: int = MAX_ITER,
                     reg_param: float = REG_PARAM) -> Pipeline:
    """The four-stage pipeline; ``labels`` are the training labels in index order,
    ``n_domains`` is the number of distinct training domains, all of which the vocabulary holds."""
    vocabulary = CountVectorizer(inputCol="domains", outputCol="features", minDF=1.0,
                                 vocabSize=max(1, n_domains))
    indexer = StringIndexer(inputCol=LABEL, outputCol="label", stringOrderType="frequencyDesc",
                            handleInvalid="error")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                               regParam=reg_param, elasticNetParam=0.0, family="multinomial")
    back = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels)
    return Pipeline(stages=[vocabulary, indexer, model, back])


def training_labels(train: DataFrame) -> list[str]:
    """Labels ordered as the indexer numbers them: most frequent first, ties
    by label.  Only one row per label reaches the driver."""
    counts = train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"))
    return [r[0] for r in counts.orderBy(F.col("n").desc(), F.col(LABEL).asc()).collect()]


def _n_domains(train: DataFrame) -> int:
    return train.select(F.explode("domains")).distinct().count()


@dataclass
class TrainedSegments:
    model: PipelineModel
    model_path: str
    held_out: DataFrame
    predictions: DataFrame


def predict(model: PipelineModel, profiles: DataFrame, keep: Sequence[str] = ("uid",)) -> DataFrame:
    """``(*keep, gender_age)`` predicted from each row's ``domains``.

    Domains outside the training vocabulary are ignored; an empty profile
    gets the intercept-only prediction.  Works on batch and streaming frames.
    """
    features = profiles.select(*keep, F.coalesce("domains", F.array().cast("array<string>")).alias("domains"))
    scored = model.transform(features)
    return scored.select(*keep, F.col("predicted_label").alias(LABEL))


def train_segment_classifier(profiles: DataFrame, model_path: str, max_iter: int = MAX_ITER,
                             reg_param: float = REG_PARAM, hold_out: bool = True) -> TrainedSegments:
    """Fit on labelled non-held-out profiles, save the pipeline as the version
    in use of the model store ``model_path`` and predict the labelled held-out
    users.  Without ``hold_out`` these are learned from, too."""
    labelled = profiles.where(F.col(LABEL).isNotNull())
    train = (labelled.where(~is_held_out()) if hold_out else labelled).persist()
    try:
        labels = training_labels(train)
        model = segment_pipeline(labels, _n_domains(train), max_iter, reg_param).fit(train)
    finally:
        train.unpersist()
    if list(model.stages[1].labels) != labels:
        raise RuntimeError("label order of the indexer and the label mapping differ")
    save_model(model, model_path)
    held_out = labelled.where(is_held_out())
    return TrainedSegments(model, model_path, held_out, predict(model, held_out))


def tuning_fold(uid: str = "uid") -> Column:
    """The fold (0 to 2) of a training user, by the last character of uid."""
    last = F.substring(uid, -1, 1)
    return F.when(last.isin("4", "5", "6", "7"), 0).when(last.isin("8", "9", "a", "b"), 1).otherwise(2)


def tune_segment_classifier(profiles: DataFrame, model_path: str, reg_params: Sequence[float] = REG_PARAMS,
                            max_iter: int = MAX_ITER) -> DataFrame:
    """Choose the regularisation by cross-validation and save the model trained with it to the store ``model_path``.

    Only training users take part.  Each fold is predicted by models that know
    the other folds alone: vocabulary and labels are learned once per fold and
    shared by all regularisations.  Returns ``(reg_param, n_users, correct,
    chosen)``; of equally good settings the strongest regularisation is chosen.
    """
    spark = profiles.sparkSession
    users = materialized(profiles.where(F.col(LABEL).isNotNull() & ~is_held_out())
                         .select("uid", LABEL, "domains", tuning_fold().alias("fold")), "training-users")
    correct = dict.fromkeys(reg_params, 0)
    for fold in range(FOLDS):
        train, test = users.where(F.col("fold") != fold), users.where(F.col("fold") == fold)
        labels = training_labels(train)
        if not labels:
            continue
        vocabulary, indexer, classifier, back = segment_pipeline(labels, _n_domains(train), max_iter).getStages()
        features = vocabulary.fit(train)
        rows = indexer.fit(train).transform(features.transform(train)).select("features", "label").persist()
        try:
            for reg_param in reg_params:
                model = classifier.copy({classifier.regParam: reg_param}).fit(rows)
                scored = PipelineModel([features, model, back]).transform(test)
                correct[reg_param] += scored.where(F.col("predicted_label") == F.col(LABEL)).count()
        finally:
            rows.unpersist()
    best = max(reg_params, key=lambda r: (correct[r], r))
    n_users = users.count()
    if n_users:
        train_segment_classifier(profiles, model_path, max_iter, best)
    return spark.createDataFrame([(float(r), n_users, correct[r], r == best) for r in reg_params],
                                 "reg_param double, n_users long, correct long, chosen boolean")


def classifier_evaluation(held_out: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per true label of held-out users: support, predicted and correct counts."""
    pairs = held_out.select("uid", F.col(LABEL).alias("truth")).join(
        predictions.select("uid", F.col(LABEL).alias("guess")), "uid")
    truth = pairs.groupBy("truth").agg(F.count(F.lit(1)).alias("support"),
                                       F.count_if(F.col("truth") == F.col("guess")).alias("correct"))
    guessed = pairs.groupBy("guess").agg(F.count(F.lit(1)).alias("predicted"))
    joined = truth.join(guessed, truth.truth == guessed.guess, "left")
    return joined.select(F.col("truth").alias(LABEL), "support",
                         F.coalesce("predicted", F.lit(0)).cast("long").alias("predicted"), "correct")


def segment_prediction_mix(labelled: DataFrame, predictions: DataFrame) -> DataFrame:
    """Label shares among labelled users next to the shares the model predicts
    for unlabelled users: a label whose predicted share drifts far from its
    labelled share points at a shifted audience or a stale model.

    ``(gender_age, labelled_users, labelled_share, predicted_users, predicted_share)``;
    shares are null when their side has no users.
    """
    known = labelled.groupBy(LABEL).agg(F.count(F.lit(1)).alias("labelled_users"))
    guessed = predictions.groupBy(LABEL).agg(F.count(F.lit(1)).alias("predicted_users"))
    mix = known.join(guessed, LABEL, "full")
    labelled_total = known.agg(F.sum("labelled_users")).scalar()
    predicted_total = guessed.agg(F.sum("predicted_users")).scalar()
    lab = F.coalesce(F.col("labelled_users"), F.lit(0)).cast("long")
    pred = F.coalesce(F.col("predicted_users"), F.lit(0)).cast("long")
    return mix.select(LABEL, lab.alias("labelled_users"), (lab / labelled_total).alias("labelled_share"),
                      pred.alias("predicted_users"), (pred / predicted_total).alias("predicted_share"))


# --- table-folder wrappers -------------------------------------------------

def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    users = spread(read_table(spark, tables_dir, "user_visits").select("uid", "gender_age", "visits"))
    return domain_profiles(users)


def train_from_tables(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> TrainedSegments:
    path = model_path or scratch_path(spark, "segment-model")
    return train_segment_classifier(_profiles(spark, tables_dir), path)


def train_segment_classifier_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_from_tables(spark, tables_dir).predictions


def tune_segment_classifier_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tune_segment_classifier(_profiles(spark, tables_dir), scratch_path(spark, "tuned-segment-model"))


def segment_predictions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    trained = train_from_tables(spark, tables_dir)
    model = load_model(spark, trained.model_path)
    return predict(model, _profiles(spark, tables_dir).where(F.col(LABEL).isNull()))


def classifier_evaluation_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    trained = train_from_tables(spark, tables_dir)
    return classifier_evaluation(trained.held_out, trained.predictions)


def model_round_trip_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    trained = train_from_tables(spark, tables_dir)
    reloaded = load_model(spark, trained.model_path)
    return predict(reloaded, trained.held_out)


def segment_prediction_mix_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    trained = train_from_tables(spark, tables_dir)
    profiles = _profiles(spark, tables_dir)
    scored = predict(load_model(spark, trained.model_path), profiles.where(F.col(LABEL).isNull()))
    return segment_prediction_mix(profiles.where(F.col(LABEL).isNotNull()), scored)
