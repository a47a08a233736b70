"""Not-modified revisits of a web archive, resolved to the responses that they stand for.

A revisit refers to the latest earlier full response of the same canonical
address.  The captures are sorted by address and time over the whole cluster,
so an address with a third of all captures spans many parts; what a part must
know of the parts before it is one response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epistle.llm.shared import in_order, stored

# Headers of a 304 response that replace those of the stored one (RFC 9110, 15.4.5).
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
# Query parameters that do not choose the content.
_TRACKING = r"^(utm_[^=]*|fbclid|gclid|sessionid|phpsessid|jsessionid)(=|$)"


def canonical_url(url: Column) -> Column:
    """Host and port, path and sorted query, without scheme, "www.", default port, tracking and fragment."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, "^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"),
                     lambda p: (p != "") & ~F.lower(p).rlike(_TRACKING))
    asked = F.array_join(F.sort_array(query), "&")
    return F.concat(host, path, F.when(asked != "", F.concat(F.lit("?"), asked)).otherwise(""))


def _lower_names(headers: Column) -> Column:
    """The headers with lower-case names; of names that differ in case alone, the greatest value stays."""
    entries = F.array_sort(F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value"))))
    last = lambda e, i: F.coalesce(F.get(entries, i + 1)["key"] != e["key"], F.lit(True))
    return F.map_from_entries(F.filter(entries, last))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit: ``record_id``, ``response_id``, ``outcome`` and merged ``headers``.

    ``captures`` holds ``record_id``, ``url``, ``fetched_at``, ``status`` and
    ``headers`` (a map): status 200 is a full response, 304 a revisit, others
    play no part.  Outcomes: "resolved" when the first validator that both sides
    have (entity tag, then modification time) agrees; "changed" when it differs;
    "unchecked" when they share none; "no response" when nothing earlier exists,
    or the revisit lacks an address or a time.  Only a resolved or unchecked
    revisit gets headers: those of the response, with the permitted ones of the
    revisit on top.  Of responses at the same time the greatest id counts, and a
    response at the revisit's own time is not earlier.
    """
    rows = (captures.where(F.col("status").isin(200, 304))
            .select("record_id", canonical_url(F.col("url")).alias("address"), "fetched_at",
                    (F.col("status") == 304).alias("is_revisit"),
                    F.coalesce("headers", F.create_map().cast("map<string,string>")).alias("headers")))
    placed = F.col("address").isNotNull() & F.col("fetched_at").isNotNull()
    response = F.when(~F.col("is_revisit"), F.struct("record_id", "headers"))
    # Revisits come first among captures of one moment.
    dealt = stored(in_order(rows.where(placed).withColumn("order", F.when(F.col("is_revisit"), 0).otherwise(1)),
                            "address", "fetched_at", "order", "record_id").withColumn("response", response), "captures")

    so_far = Window.partitionBy("part", "address").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    within = dealt.withColumn("found", F.last("response", ignorenulls=True).over(so_far)).where("is_revisit")
    # One row per part: its first and last address and the last response of the latter.
    borders = dealt.groupBy("part").agg(F.min("address").alias("first"), F.max("address").alias("address"))
    tails = (dealt.where(~F.col("is_revisit")).join(F.broadcast(borders.drop("first")), ["part", "address"])
             .groupBy("part").agg(F.max_by("response", "place").alias("response")))
    earlier = Window.partitionBy("address").orderBy("part", "is_tail").rowsBetween(Window.unboundedPreceding, -1)
    ends = borders.join(tails, "part", "left")
    marks = (ends.select("part", "address", "response", F.lit(1).alias("is_tail"))
             .unionByName(ends.select("part", F.col("first").alias("address"), F.lit(None).cast(
                 ends.schema["response"].dataType).alias("response"), F.lit(0).alias("is_tail"))))
    carried = (marks.withColumn("carried", F.last("response", ignorenulls=True).over(earlier))
               .where("is_tail = 0").select("part", "address", "carried"))
    found = (within.join(F.broadcast(carried), ["part", "address"], "left")
             .select("record_id", "headers", F.coalesce("found", "carried").alias("found")))
    alone = rows.where("is_revisit").where(~placed).select(
        "record_id", "headers", F.lit(None).cast(found.schema["found"].dataType).alias("found"))
    return _merged(found.unionByName(alone))


def _merged(found: DataFrame) -> DataFrame:
    new, old = F.col("new"), F.col("old")
    differs = lambda name: new[name] != old[name]
    outcome = (F.when(F.col("found").isNull(), "no response")
               .when(differs("etag").isNotNull(), F.when(differs("etag"), "changed").otherwise("resolved"))
               .when(differs("last-modified").isNotNull(), F.when(differs("last-modified"), "changed").otherwise("resolved"))
               .otherwise("unchecked"))
    update = F.map_filter(new, lambda name, _: name.isin(*PERMITTED))
    kept = F.map_filter(old, lambda name, _: ~F.map_contains_key(update, name))
    return (found.withColumns({"new": _lower_names(F.col("headers")), "old": _lower_names(F.col("found.headers"))})
            .withColumn("outcome", outcome)
            .select("record_id", F.col("found.record_id").alias("response_id"), "outcome",
                    F.when(F.col("outcome").isin("resolved", "unchecked"), F.map_concat(kept, update)).alias("headers")))
