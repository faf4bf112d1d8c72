"""Command-line entry points: ``python -m cohortlens <job> [options]``.

Every job takes its input paths, an output path and its parameters as
arguments.  Inputs are read in the project's own formats by default
(tab-separated ratings, pipe-separated films, JSON-lines corpus and visits,
raw log text, cohort JSON); ``--parquet`` reads Parquet tables instead.
Under ``spark-submit`` the submitted session is used; otherwise a local
session is started.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources import delimited, sinks, text
from cohortlens.sources.schemas import CORPUS_SCHEMA, REQUESTS_SCHEMA


def _session(args: argparse.Namespace) -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    if args.local:
        from cohortlens.session import local_session
        return local_session("cohortlens-" + args.job)
    return SparkSession.builder.appName("cohortlens-" + args.job).getOrCreate()


def _ints(text_value: str) -> tuple[int, ...]:
    return tuple(int(x) for x in text_value.split(",") if x.strip())


# --- readers per input kind ---------------------------------------------------

def _ratings(spark: SparkSession, args) -> DataFrame:
    return spark.read.parquet(args.ratings) if args.parquet else delimited.read_ratings_tsv(spark, args.ratings)


def _films(spark: SparkSession, args) -> DataFrame:
    return spark.read.parquet(args.films) if args.parquet else delimited.read_films_psv(spark, args.films)


def _corpus(spark: SparkSession, args) -> DataFrame:
    if args.parquet:
        return spark.read.parquet(args.corpus).select(*CORPUS_SCHEMA.fieldNames())
    return text.read_corpus_json(spark, args.corpus)


def _requests(spark: SparkSession, args) -> DataFrame:
    if args.parquet:
        return spark.read.parquet(args.requests)
    return spark.read.schema(REQUESTS_SCHEMA).json(args.requests)


def _lines(spark: SparkSession, args) -> DataFrame:
    if args.parquet:
        return spark.read.parquet(args.logs).select("value")
    return text.read_log_lines(spark, args.logs)


def _cohort(spark: SparkSession, args) -> DataFrame:
    return spark.read.parquet(args.cohort) if args.parquet else text.read_cohort_json(spark, args.cohort, args.multiline)


def _visits(spark: SparkSession, args) -> DataFrame:
    if args.parquet:
        return spark.read.parquet(args.visits).select("uid", "gender_age", "visits")
    return text.read_visits_json(spark, args.visits)


# --- jobs ---------------------------------------------------------------------

def rating_histograms_job(spark: SparkSession, args) -> None:
    from cohortlens.plans.ratings import rating_histograms
    bins = _ints(args.bins) if args.bins else None
    sinks.write_json_object(rating_histograms(_ratings(spark, args), _films(spark, args), args.item, bins), args.out)


def latest_ratings_job(spark: SparkSession, args) -> None:
    from cohortlens.plans.ratings import latest_user_film_ratings
    latest_user_film_ratings(spark, _ratings(spark, args), args.table)


def _write_counts(spark: SparkSession, counts: dict[str, int], path: str) -> None:
    spark.createDataFrame(list(counts.items()), "reason string, n long").coalesce(1).write.json(path)


def validate_ratings_job(spark: SparkSession, args) -> None:
    from cohortlens.plans.ratings import write_rating_validation
    report = write_rating_validation(_ratings(spark, args), _films(spark, args), args.quarantine, args.out)
    _write_counts(spark, report, args.report)


def similar_documents_job(spark: SparkSession, args) -> None:
    from cohortlens.plans.recommend import similar_documents
    ranks = _ints(args.ranks)
    result = similar_documents(_corpus(spark, args), _requests(spark, args), args.features, (ranks[0], ranks[1]),
                               args.lang, args.anchor)
    result.write.parquet(args.out)


def recommendation_lists_job(spark: SparkSession, args) -> None:
    from cohortlens.plans.recommend import recommendation_lists, similar_documents, write_recommendation_object
    lists = recommendation_lists(similar_documents(_corpus(spark, args), _requests(spark, args), "language_idf"))
    write_recommendation_object(lists, args.out)


def all_neighbors_job(spark: SparkSession, args) -> None:
    from cohortlens.plans.recommend import all_document_neighbors
    all_document_neighbors(_corpus(spark, args), args.k).write.parquet(args.out)


def validate_corpus_job(spark: SparkSession, args) -> None:
    from cohortlens.plans.corpus import write_corpus_validation
    report = write_corpus_validation(_corpus(spark, args), args.quarantine, args.out)
    _write_counts(spark, report, args.report)


def load_json_job(spark: SparkSession, args) -> None:
    from cohortlens.sources import schemas
    from cohortlens.sources.json_lines import load_json_lines
    schema = {"visits": schemas.VISITS_SCHEMA, "corpus": schemas.CORPUS_SCHEMA, "cohort": schemas.COHORT_SCHEMA}[args.kind]
    print(load_json_lines(spark, args.source, schema, args.out))


def log_ingest_job(spark: SparkSession, args) -> None:
    from cohortlens.plans.weblogs import write_log_ingest
    write_log_ingest(_lines(spark, args), args.out, args.quarantine)


def domain_relevance_job(spark: SparkSession, args) -> None:
    from cohortlens.plans import weblogs
    hits = weblogs.log_domains(weblogs.access_log_fields(_lines(spark, args)))
    if args.weight == "id":
        ranked = weblogs.domain_relevance_id_weight(hits, _cohort(spark, args), args.k)
    else:
        ranked = weblogs.domain_relevance(hits, weblogs.cohort_members(_cohort(spark, args)), args.k)
    sinks.write_ranked_tsv(ranked, args.out, "rank", ["domain", "metric"], decimal_places=20)


def visit_domains_job(spark: SparkSession, args) -> None:
    from cohortlens.plans.visits import visit_domains
    visit_domains(_visits(spark, args), args.mode).write.json(args.out)


def validate_visits_job(spark: SparkSession, args) -> None:
    from cohortlens.plans.visits import visit_quarantine, visit_validation_report
    users = _visits(spark, args)
    visit_quarantine(users).write.parquet(args.quarantine)
    visit_validation_report(users).write.json(args.report)


def train_segments_job(spark: SparkSession, args) -> None:
    from cohortlens.plans.classify import train_segment_classifier
    from cohortlens.plans.visits import domain_profiles
    trained = train_segment_classifier(domain_profiles(_visits(spark, args)), args.model)
    trained.predictions.write.json(args.out)


def score_segments_job(spark: SparkSession, args) -> None:
    from cohortlens.plans.classify import LABEL, predict
    from cohortlens.plans.models import load_model
    from cohortlens.plans.visits import domain_profiles
    profiles = domain_profiles(_visits(spark, args)).where(F.col(LABEL).isNull())
    predict(load_model(spark, args.model), profiles).write.json(args.out)


def _topic(spark: SparkSession, args, appends: bool = True) -> DataFrame:
    from cohortlens.streaming.topic import kafka_stream, landed_topic_stream
    if args.kafka_servers:
        return kafka_stream(spark, args.kafka_servers, args.topic)
    return landed_topic_stream(spark, args.landed, args.glob, appends=appends)


def _await(query, args) -> None:
    if args.available_now:
        query.awaitTermination()
    else:
        query.awaitTermination(args.timeout) if args.timeout else query.awaitTermination()


def score_stream_job(spark: SparkSession, args) -> None:
    from cohortlens.plans.models import load_model
    from cohortlens.streaming.jobs import start_latest_predictions, start_segment_predictions, start_segment_publisher
    from cohortlens.streaming.topic import kafka_sink_options
    if args.follow_model:
        if args.publish != "folder":
            raise SystemExit("--follow-model publishes to a folder")
        _await(start_latest_predictions(_topic(spark, args), args.model, args.out, args.checkpoint,
                                        available_now=args.available_now, interval=args.interval), args)
        return
    model = load_model(spark, args.model)
    if args.publish == "folder":
        query = start_segment_predictions(_topic(spark, args), model, args.out, args.checkpoint,
                                          available_now=args.available_now, interval=args.interval)
    elif args.publish == "kafka":
        query = start_segment_publisher(_topic(spark, args), model, args.checkpoint, "kafka",
                                        kafka_sink_options(args.kafka_servers, args.out),
                                        available_now=args.available_now, interval=args.interval)
    else:
        query = start_segment_publisher(_topic(spark, args), model, args.checkpoint, "console",
                                        available_now=args.available_now, interval=args.interval)
    _await(query, args)


def stream_job(spark: SparkSession, args) -> None:
    from cohortlens.streaming import jobs
    records = _topic(spark, args, appends=args.kind in ("visits", "quarantine", "events"))
    trigger = {"available_now": args.available_now, "interval": args.interval}
    if args.kind == "visits":
        query = jobs.start_stream_visits(records, args.out, args.checkpoint, **trigger)
    elif args.kind == "quarantine":
        query = jobs.start_quarantine(records, args.out, args.checkpoint, **trigger)
    elif args.kind == "events":
        query = jobs.start_visit_events(records, args.out, args.checkpoint, **trigger)
    elif args.kind == "profiles":
        query = jobs.start_changelog_sink(jobs.user_profiles_stream(records), args.out, args.checkpoint, **trigger)
    else:
        query = jobs.start_changelog_sink(jobs.domain_visitor_stream(records), args.out, args.checkpoint, **trigger)
    _await(query, args)


# --- argument parsing -----------------------------------------------------------

def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohortlens", description=__doc__.splitlines()[0])
    parser.add_argument("--local", action="store_true", help="start a local session when none is active")
    parser.add_argument("--parquet", action="store_true", help="read inputs as Parquet tables")
    sub = parser.add_subparsers(dest="job", required=True)

    def job(name, fn, help_text):
        p = sub.add_parser(name, help=help_text)
        p.set_defaults(run=fn)
        return p

    p = job("rating-histograms", rating_histograms_job, "counts per rating for one film and for all films")
    p.add_argument("--ratings", required=True)
    p.add_argument("--films", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--item", type=int, default=302)
    p.add_argument("--bins", default="", help="e.g. 1,2,3,4,5 to report every bin")

    p = job("latest-ratings", latest_ratings_job, "upsert ratings into the keyed latest-rating table")
    p.add_argument("--ratings", required=True)
    p.add_argument("--table", required=True)

    p = job("validate-ratings", validate_ratings_job, "quarantine bad ratings, write clean ones and a report")
    for name in ("--ratings", "--films", "--out", "--quarantine", "--report"):
        p.add_argument(name, required=True)

    p = job("similar-documents", similar_documents_job, "nearest same-language documents per request")
    for name in ("--corpus", "--requests", "--out"):
        p.add_argument(name, required=True)
    p.add_argument("--features", choices=["corpus_idf", "language_idf", "hashed"], default="corpus_idf")
    p.add_argument("--ranks", default="1,10")
    p.add_argument("--lang", default=None)
    p.add_argument("--anchor", type=int, default=None, help="restrict the corpus to this document's language")

    p = job("recommendation-lists", recommendation_lists_job, "one JSON object of id lists per request")
    for name in ("--corpus", "--requests", "--out"):
        p.add_argument(name, required=True)

    p = job("all-neighbors", all_neighbors_job, "nearest documents of every document")
    p.add_argument("--corpus", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--k", type=int, default=10)

    p = job("validate-corpus", validate_corpus_job, "quarantine unusable documents, write clean ones and a report")
    for name in ("--corpus", "--out", "--quarantine", "--report"):
        p.add_argument(name, required=True)

    p = job("load-json", load_json_job, "load JSON lines into a table that keeps the text of broken lines")
    p.add_argument("kind", choices=["visits", "corpus", "cohort"])
    for name in ("--source", "--out"):
        p.add_argument(name, required=True)

    p = job("log-ingest", log_ingest_job, "typed hits partitioned by day, quarantining bad lines")
    for name in ("--logs", "--out", "--quarantine"):
        p.add_argument(name, required=True)

    p = job("domain-relevance", domain_relevance_job, "domains most characteristic of the cohort, as TSV")
    p.add_argument("--multiline", action="store_true", help="each cohort file is one JSON value over several lines")
    for name in ("--logs", "--cohort", "--out"):
        p.add_argument(name, required=True)
    p.add_argument("--k", type=int, default=200)
    p.add_argument("--weight", choices=["cohort", "id"], default="cohort")

    p = job("visit-domains", visit_domains_job, "domain of every visit of every record")
    p.add_argument("--visits", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--mode", choices=["host", "heuristic"], default="host")

    p = job("validate-visits", validate_visits_job, "quarantine failing records and count problems")
    for name in ("--visits", "--quarantine", "--report"):
        p.add_argument(name, required=True)

    p = job("train-segments", train_segments_job, "train and save the segment classifier")
    for name in ("--visits", "--model", "--out"):
        p.add_argument(name, required=True)

    p = job("score-segments", score_segments_job, "score unlabelled users with a saved classifier")
    for name in ("--visits", "--model", "--out"):
        p.add_argument(name, required=True)

    def stream_args(p):
        p.add_argument("--kafka-servers", default=None)
        p.add_argument("--topic", default="visits")
        p.add_argument("--landed", default=None, help="folder of landed topic records (Parquet)")
        p.add_argument("--glob", default="*.parquet")
        p.add_argument("--out", required=True)
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--available-now", action="store_true", help="process what is there, then stop")
        p.add_argument("--timeout", type=int, default=None, help="seconds to run before returning")

    p = job("score-stream", score_stream_job, "predict the segment of every message on the stream")
    p.add_argument("--model", required=True)
    p.add_argument("--publish", choices=["folder", "kafka", "console"], default="folder",
                   help="where predictions go: --out is a folder, or the output topic for kafka")
    p.add_argument("--interval", default="10 seconds")
    p.add_argument("--follow-model", action="store_true", help="take up models trained later, between two batches")
    stream_args(p)

    p = job("stream", stream_job, "land, quarantine, profile or count the visit stream")
    p.add_argument("kind", choices=["visits", "quarantine", "events", "profiles", "domains"])
    p.add_argument("--interval", default=None)
    stream_args(p)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = _session(args)
    args.run(spark, args)
