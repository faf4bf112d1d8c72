"""Files written and read back, and the layouts that users' own files have."""

import pytest

from cohortlens.plans import cli, visits
from cohortlens.sources import delimited, text
from cohortlens.sources.schemas import FILMS_SCHEMA
from tests.oracle import spark_rows


def test_films_keep_their_text(spark, sf001, tmp_path):
    titles = ["  outer spaces ", "two\nlines", "", None, 'a "quoted" | title', "ends in \\", '"', "плёнка", "x\\|y"]
    films = spark.createDataFrame([(i, t, "22-Oct-1989") for i, t in enumerate(titles)], FILMS_SCHEMA)
    delimited.write_films_psv(films, str(tmp_path / "made"))
    assert {r.item_id: r.item_title for r in delimited.read_films_psv(spark, str(tmp_path / "made")).collect()} == dict(enumerate(titles))
    films = spark.read.parquet(f"{sf001}/films.parquet").replace({"": None}, subset=["release_date"])
    delimited.write_films_psv(films, str(tmp_path / "films"))
    assert spark_rows(delimited.read_films_psv(spark, str(tmp_path / "films"))) == spark_rows(films)


def test_missing_malformed_and_further_fields(spark, tmp_path):
    (tmp_path / "u.item").write_text("1|A (1990)|01-Jan-1990||http://x|0\n2||\nx|B|\n")
    found = [tuple(r) for r in delimited.read_films_psv(spark, str(tmp_path / "u.item")).collect()]
    assert found == [(1, "A (1990)", "01-Jan-1990"), (2, None, None), (None, "B", None)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_json_and_text_inputs_read_back(spark, request, folder, tmp_path):
    tables = [spark.read.parquet(f"{request.getfixturevalue(folder)}/{name}.parquet")
              for name in ("user_visits", "corpus", "cohort", "access_log")]
    for before, after in zip(tables, visits.json_round_trip(*tables, str(tmp_path / "files")), strict=True):
        assert spark_rows(after) == spark_rows(before.select(*after.columns))


def test_cohort_layouts(spark, tmp_path):
    (tmp_path / "lines.json").write_text('{"autousers": [1, "2"]}\n{"more": 0, "autousers": ["3"]}\n')
    (tmp_path / "one.json").write_text('{\n "autousers": [\n  "4",\n 5]\n}\n')
    assert [r.autousers for r in text.read_cohort_json(spark, str(tmp_path / "lines.json")).collect()] == [["1", "2"], ["3"]]
    assert [r.autousers for r in text.read_cohort_json(spark, str(tmp_path / "one.json"), True).collect()] == [["4", "5"]]


def test_jobs_read_the_projects_own_formats(spark, tmp_path):
    (tmp_path / "log").write_text("1 5.0 http://a.example/x,y\n2 6.0 http://b.example/\n")
    (tmp_path / "cohort").write_text('{\n"autousers": ["1"]}')
    (tmp_path / "visits").write_text('{"uid": "u", "visits": [{"url": "http://a.example/", "timestamp": 1}]}\n')
    (tmp_path / "corpus").write_text('{"id": 1, "lang": "en", "desc": "a b"}\n{"id": 2, "lang": "en", "desc": "a b c"}\n')
    t = str(tmp_path)
    cli.main(["domain-relevance", "--multiline", "--logs", f"{t}/log", "--cohort", f"{t}/cohort", "--out", f"{t}/ranked"])
    assert [r.value.split("\t")[0] for r in spark.read.text(f"{t}/ranked").collect()][0] == "a.example"
    cli.main(["visit-domains", "--visits", f"{t}/visits", "--out", f"{t}/domains"])
    assert spark.read.json(f"{t}/domains").first().domains == ["a.example"]
    cli.main(["all-neighbors", "--corpus", f"{t}/corpus", "--out", f"{t}/near"])
    assert {(r.query_id, r.id) for r in spark.read.parquet(f"{t}/near").collect()} == {(1, 2), (2, 1)}
