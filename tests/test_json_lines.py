"""Loading JSON lines of which some are broken; all lines are made up for the tests."""

import pytest

from cohortlens.sources.json_lines import broken_lines, load_json_lines, loaded_records, parsed_lines
from cohortlens.sources.schemas import COHORT_SCHEMA, CORPUS_SCHEMA, VISITS_SCHEMA

INTACT = ['{"uid":"a","visits":[{"url":"x","timestamp":1},{"timestamp":null}]}', "{}", '{"uid":5,"visits":[],"more":{"x":1}}',
          ' {"visits":null,"gender_age":"F:18-24","uid":"é}"} ']
BROKEN = ['{"uid":"a","visits":[{"url":"x","timestamp":1}]', "", "  ", "null", "ping", '{"uid":"b"} x', '{"uid":"c"},{"uid":"d"}',
          '[{"uid":"e"}]', '{"uid":"f","visits":[{"url":"x","timestamp":"zz"}]}', '{"uid":"g","visits":{"url":1}}']


def test_only_whole_objects_are_records(spark):
    lines = spark.createDataFrame([(x,) for pair in zip(INTACT * 3, BROKEN, strict=False) for x in pair], "value string")
    got = parsed_lines(lines, VISITS_SCHEMA).collect()
    assert sorted(r.broken_line for r in got if r.broken_line is not None) == sorted(BROKEN)
    assert all(r.uid is None and r.gender_age is None and r.visits is None for r in got if r.broken_line is not None)
    records = {(r.uid, r.gender_age, None if r.visits is None else tuple(map(tuple, r.visits)))
               for r in got if r.broken_line is None}
    assert records == {("a", None, (("x", 1), (None, None))), (None, None, None), ("5", None, ()), ("é}", "F:18-24", None)}


@pytest.mark.parametrize("schema,good,bad", [(VISITS_SCHEMA, '{"uid":"a"}', '{"uid":"a"'),
                                             (CORPUS_SCHEMA, '{"id":1,"lang":"en","desc":"x"}', '{"id":"one"}'),
                                             (COHORT_SCHEMA, '{"autousers":["1",2]}', '{"autousers":3}')])
def test_every_line_is_loaded_or_set_aside(spark, tmp_path, schema, good, bad):
    (tmp_path / "in.json").write_text("\n".join([good, bad, good]))
    counts = load_json_lines(spark, str(tmp_path / "in.json"), schema, str(tmp_path / "out"))
    assert counts == {"loaded": 2, "broken": 1}
    records = loaded_records(spark, schema, str(tmp_path / "out"))
    assert records.columns == schema.fieldNames() and records.count() == 2
    assert [r[0] for r in broken_lines(spark, schema, str(tmp_path / "out")).collect()] == [bad]


def test_an_empty_file_gives_an_empty_table(spark, tmp_path):
    (tmp_path / "in.json").write_text("")
    assert load_json_lines(spark, str(tmp_path / "in.json"), VISITS_SCHEMA, str(tmp_path / "out")) == {"loaded": 0, "broken": 0}
    assert loaded_records(spark, VISITS_SCHEMA, str(tmp_path / "out")).count() == 0
