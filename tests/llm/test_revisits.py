from datetime import datetime

from pyspark.sql import functions as F

from epistle.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id bigint, url string, fetched_at timestamp, status int, headers map<string,string>, part string"


def at(day):
    return datetime(2024, 1, day)


def test_addresses(spark):
    urls = ["HTTPS://www.Example.org:443/A/?b=2&a=1&utm_source=x#top", "http://example.org/A?a=1&b=2", "example.org/A/"]
    found = [r[0] for r in spark.createDataFrame([(u,) for u in urls], "u string").select(canonical_url(F.col("u"))).collect()]
    assert found == ["example.org/A?a=1&b=2"] * 2 + ["example.org/A"]


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [
        (1, "http://e.org/a", at(1), 200, {"ETag": "x", "Content-Type": "text/html", "Date": "1"}, ""),
        (2, "http://e.org/a", at(3), 200, {"ETag": "y", "Last-Modified": "m"}, ""),
        (3, "https://e.org/a#f", at(2), 304, {"etag": "x", "date": "2", "content-length": "0"}, ""),
        (4, "http://e.org/a", at(3), 304, {"etag": "y"}, ""),  # the response of the same moment is not earlier
        (5, "http://e.org/a", at(4), 304, {"last-modified": "m"}, ""),
        (6, "http://e.org/b", at(4), 304, {"etag": "y"}, ""),
        (7, None, at(4), 304, None, ""), (8, "http://e.org/a", None, 304, {}, ""), (9, "http://e.org/a", at(5), 304, None, ""),
        (10, "http://e.org/a", at(4), 404, {"etag": "z"}, ""),
        (11, "http://e.org/c", at(1), 200, {"ETag": "x", "etag": "x", "Vary": None, "vary": "a"}, ""),
        (12, "http://e.org/c", at(2), 304, {"ETAG": "x", "Etag": "w"}, ""),
    ]
    found = {r.record_id: (r.response_id, r.outcome, r.headers) for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {
        3: (1, "resolved", {"etag": "x", "content-type": "text/html", "date": "2"}), 4: (1, "changed", None),
        5: (2, "resolved", {"etag": "y", "last-modified": "m"}), 6: (None, "no response", None), 7: (None, "no response", None),
        8: (None, "no response", None), 12: (11, "resolved", {"etag": "x", "vary": "a"}), 9: (2, "unchecked", {"etag": "y", "last-modified": "m"})}


def test_an_address_with_most_captures_spans_parts(spark):
    rows = [(i, "e.org/hot" if i % 5 else f"e.org/{i}", datetime(2024, 1, 1 + i // 1440, i // 60 % 24, i % 60), 200 if i % 500 == 1 else 304, {}, "")
            for i in range(4000)]
    found = resolve_revisits(spark.createDataFrame(rows, SCHEMA).repartition(8)).where("response_id is not null").collect()
    assert all(r.response_id == (r.record_id - 1) // 500 * 500 + 1 for r in found)
    assert len(found) == 4000 * 4 // 5 - 8
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0
