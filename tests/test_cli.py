"""Command-line jobs end to end on small files the tests write."""

import json
import os

from pyspark.sql import functions as F

from cohortlens.plans import cli
from cohortlens.plans.weblogs import read_hits, read_quarantine
from cohortlens.sources import delimited


def test_rating_histograms_job_writes_one_object(spark, sf001, tmp_path):
    ratings = spark.read.parquet(f"{sf001}/ratings.parquet")
    films = spark.read.parquet(f"{sf001}/films.parquet")
    delimited.write_ratings_tsv(ratings, str(tmp_path / "ratings"))
    delimited.write_films_psv(films, str(tmp_path / "films"))
    out = str(tmp_path / "hist")
    cli.main(["rating-histograms", "--ratings", str(tmp_path / "ratings"), "--films", str(tmp_path / "films"),
              "--out", out])
    lines = [line for f in sorted(os.listdir(out)) if f.startswith("part-")
             for line in open(os.path.join(out, f), encoding="utf-8") if line.strip()]
    assert len(lines) == 1
    obj = json.loads(lines[0])
    assert set(obj) == {"hist_film", "hist_all"}
    assert sum(obj["hist_all"]) == ratings.where(F.col("rating").isNotNull()).count()


def test_domain_relevance_job_writes_ranked_tsv(spark, sf001, tmp_path):
    out = str(tmp_path / "rel")
    cli.main(["--parquet", "domain-relevance", "--logs", f"{sf001}/access_log.parquet",
              "--cohort", f"{sf001}/cohort.parquet", "--out", out, "--k", "20"])
    lines = [line.rstrip("\n") for f in sorted(os.listdir(out)) if f.startswith("part-")
             for line in open(os.path.join(out, f), encoding="utf-8")]
    assert len(lines) == 20
    metrics = [float(line.split("\t")[1]) for line in lines]
    assert metrics == sorted(metrics, reverse=True)
    assert all(len(line.split("\t")[1].split(".")[1]) == 20 for line in lines)


def test_similar_documents_and_lists_jobs(spark, sf001, tmp_path):
    out = str(tmp_path / "nn")
    cli.main(["--parquet", "similar-documents", "--corpus", f"{sf001}/corpus.parquet",
              "--requests", f"{sf001}/doc_requests.parquet", "--out", out, "--ranks", "2,11", "--lang", "en"])
    ranks = {r.rank for r in spark.read.parquet(out).collect()}
    assert ranks <= set(range(2, 12)) and ranks
    lists = str(tmp_path / "lists")
    cli.main(["--parquet", "recommendation-lists", "--corpus", f"{sf001}/corpus.parquet",
              "--requests", f"{sf001}/doc_requests.parquet", "--out", lists])
    text = "".join(open(os.path.join(lists, f), encoding="utf-8").read() for f in os.listdir(lists)
                   if f.startswith("part-"))
    obj = json.loads(text)
    assert obj and all(isinstance(v, list) and len(v) <= 10 for v in obj.values())


def test_repeated_log_ingest_counts_once(spark, sf001, tmp_path):
    args = ["--parquet", "log-ingest", "--logs", f"{sf001}/access_log.parquet", "--out", str(tmp_path / "hits"),
            "--quarantine", str(tmp_path / "bad")]
    cli.main(args)
    first = read_hits(spark, str(tmp_path / "hits")).count()
    cli.main(args)
    assert read_hits(spark, str(tmp_path / "hits")).count() == first
    total = spark.read.parquet(f"{sf001}/access_log.parquet").count()
    assert first + read_quarantine(spark, str(tmp_path / "bad")).count() == total


def test_train_score_and_stream_jobs(spark, sf001, tmp_path):
    model, out = str(tmp_path / "model"), str(tmp_path / "held_out")
    cli.main(["--parquet", "train-segments", "--visits", f"{sf001}/user_visits.parquet", "--model", model,
              "--out", out])
    assert spark.read.json(out).count() > 0
    scored = str(tmp_path / "scored")
    cli.main(["--parquet", "score-segments", "--visits", f"{sf001}/user_visits.parquet", "--model", model,
              "--out", scored])
    assert spark.read.json(scored).count() > 0
    stream_out = str(tmp_path / "stream")
    cli.main(["score-stream", "--model", model, "--landed", sf001, "--glob", "visit_messages.parquet",
              "--out", stream_out, "--checkpoint", str(tmp_path / "ckpt"), "--available-now"])
    published = spark.read.json(stream_out)
    assert published.count() > 0 and "value" in published.columns


def test_validation_and_table_jobs(spark, sf001, tmp_path):
    t = str(tmp_path)
    cli.main(["--parquet", "validate-ratings", "--ratings", f"{sf001}/ratings.parquet", "--films",
              f"{sf001}/films.parquet", "--out", f"{t}/clean", "--quarantine", f"{t}/bad", "--report", f"{t}/rep"])
    report = {r.reason: r.n for r in spark.read.json(f"{t}/rep").collect()}
    assert sum(report.values()) == spark.read.parquet(f"{sf001}/ratings.parquet").count()
    assert spark.read.parquet(f"{t}/clean").count() == report["valid"]
    cli.main(["--parquet", "validate-corpus", "--corpus", f"{sf001}/corpus.parquet", "--out", f"{t}/docs",
              "--quarantine", f"{t}/bad_docs", "--report", f"{t}/doc_rep"])
    assert spark.read.parquet(f"{t}/docs").count() == {r.reason: r.n for r in spark.read.json(f"{t}/doc_rep").collect()}["valid"]
    cli.main(["--parquet", "validate-visits", "--visits", f"{sf001}/user_visits.parquet", "--quarantine",
              f"{t}/bad_visits", "--report", f"{t}/visit_rep"])
    assert spark.read.json(f"{t}/visit_rep").count() == 8
    cli.main(["--parquet", "latest-ratings", "--ratings", f"{sf001}/ratings.parquet", "--table", f"{t}/latest"])
    cli.main(["--parquet", "latest-ratings", "--ratings", f"{sf001}/ratings.parquet", "--table", f"{t}/latest"])
    assert spark.read.parquet(f"{t}/latest/snapshot=1").count() == 0
    cli.main(["--parquet", "visit-domains", "--visits", f"{sf001}/user_visits.parquet", "--out", f"{t}/vd",
              "--mode", "heuristic"])
    assert spark.read.json(f"{t}/vd").count() == spark.read.parquet(f"{sf001}/user_visits.parquet").count()
    cli.main(["--parquet", "all-neighbors", "--corpus", f"{sf001}/corpus.parquet", "--out", f"{t}/nn", "--k", "3"])
    assert {r.rank for r in spark.read.parquet(f"{t}/nn").collect()} == {1, 2, 3}


def test_existing_output_is_kept(spark, sf001, tmp_path):
    import pytest
    out = str(tmp_path / "vd")
    args = ["--parquet", "visit-domains", "--visits", f"{sf001}/user_visits.parquet", "--out", out]
    cli.main(args)
    with pytest.raises(Exception):
        cli.main(args)


def test_stream_jobs(spark, sf001, tmp_path):
    for kind in ("visits", "quarantine", "events", "profiles", "domains"):
        out, ckpt = str(tmp_path / kind), str(tmp_path / f"{kind}_ckpt")
        cli.main(["stream", kind, "--landed", sf001, "--glob", "visit_messages.parquet", "--out", out,
                  "--checkpoint", ckpt, "--available-now"])
        assert spark.read.parquet(out).count() > 0
