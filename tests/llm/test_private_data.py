import pytest
from pyspark.sql import functions as F

from epistle.llm.private_data import find_private_data, spans_text

# Invented addresses and numbers; the card and account numbers are the usual test values.
CASES = [
    ("mail é ann.b@mail.example.org.", "email:7:29"),
    ("a@b.cd_e@f.gh", "email:0:6,email:6:13"),
    ("hosts 10.0.0.256, 1234.5.6.7 and 1.2.3.4.5", "ip:33:40"),
    ("pay 4111 1111 1111 1111 or 4111 1111 1111 1112", "card:4:23"),
    ("call +1 (212) 555-0100.", "phone:5:22"),
    ("IBAN GB82 WEST 1234 5698 7654 32 and GB83 WEST 1234 5698 7654 32", "iban:5:32"),
    ("passport number 123456789 but order 987654321", "account:16:25"),
    ("accounts 12345678, 87654321 and 11223344", "account:9:17,account:19:27,account:32:40"),
    ("accounts 12345678 (Ann), 87654321 (Bob)", "account:9:17,account:25:33"),
    ("12345678 is my account", "account:0:8"),
    ("account 12345678" + " far" * 12 + " 87654321" + " far" * 12, "account:8:16"),
    ("🙂 1.2.3.4 x@y.zz", "ip:2:9,email:10:16"),
    ("+1 212 555 0100 5", "phone:0:17"),
    ("1" * 50_000, ""),
    (None, ""),
    ("", ""),
]


@pytest.fixture(scope="module")
def found(spark):
    rows = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "doc_id int, text string")
    spans = find_private_data(rows).select("doc_id", spans_text(F.col("private_spans")).alias("spans"))
    return {r.doc_id: r.spans for r in spans.collect()}


@pytest.mark.parametrize("case", range(len(CASES)))
def test_spans(found, case):
    assert found[case] == CASES[case][1]


def test_many_matches_keep_their_places(spark):
    text = " ".join(f"10.0.{i % 250}.7" for i in range(1000))
    [row] = find_private_data(spark.createDataFrame([(text,)], "text string")).collect()
    assert [text[s.start:s.end] for s in row.private_spans] == text.split(" ")


def test_a_long_list_of_accounts_is_found_as_a_whole(spark):
    numbers = [str(10_000_000 + i) for i in range(20_000)]  # made up for this test
    text = "Accounts: " + ", ".join(numbers)
    [row] = find_private_data(spark.createDataFrame([(text,)], "text string")).collect()
    assert [text[s.start:s.end] for s in row.private_spans if s.kind == "account"] == numbers
