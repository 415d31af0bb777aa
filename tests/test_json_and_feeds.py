"""Strict JSON decoding, and change feeds stored as one file or as a folder."""

import datetime as dt

import pytest
from hotgrid.session import read_table
from hotgrid.sources import changes
from hotgrid.streaming import change_feed

POINT = '"geometry":{"type":"Point","coordinates":[1,2]}'
# Deliberately broken and unusual messages, made up for this test.
MESSAGES = [
    ("{%s} xyz" % POINT, "bad_json", None),
    ("{%s}{%s}" % (POINT, POINT), "bad_json", None),
    ("{%s},{%s}" % (POINT, POINT), "bad_json", None),
    ("{'geometry':{'type':'Point','coordinates':[1,2]}}", "bad_json", None),
    ("[1]", "bad_json", None),
    ("", "bad_json", None),
    ('{"geometry":"x"}', "bad_geometry", None),
    ('{"geometry":[1]}', "bad_geometry", None),
    ('{"geometry":null}', "bad_geometry", None),
    ('{%s,"properties":"text"}' % POINT, "ok", None),
    ('{%s,"properties":[1]}' % POINT, "ok", None),
    ('{"pop":9,"properties":{"pop":"1"},%s}' % POINT, "ok", "1"),
    ('{%s,"properties":{"pop":1.2e+07}}' % POINT, "ok", "1.2e+07"),
    (" {%s} \n" % POINT, "ok", None),
]


@pytest.mark.parametrize("query", [change_feed.result_change_feed, change_feed.results_live_export])
def test_feed_stored_as_a_folder_gives_the_same_rows(spark, base, scratch, query):
    read_table(spark, base, "result_changes").repartition(3).write.parquet(scratch + "/result_changes.parquet")
    one, many = (sorted(map(str, query(spark, tables).collect())) for tables in (base, scratch))
    assert one and one == many


def test_results_with_measures_as_text_stay(spark):
    text = '{"_id":"a","type":"Feature","properties":{"pop":"0.5","old_females":"--"},"geometry":{"type":"Point","coordinates":[1.0,2.0]}}'
    row = changes.parse_results(spark.createDataFrame([("a", text)], "doc_id string, full_document string")).first()
    assert (row.lon, row.lat, row.pop, row.old_females) == (1.0, 2.0, 0.5, None)


def _parses(df):
    """How often the physical plan mentions JSON parsing."""
    return df._jdf.queryExecution().executedPlan().toString().count("from_json")
