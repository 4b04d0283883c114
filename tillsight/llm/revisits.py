"""Resolve not-modified revisit records of web archives to the response they repeat.

An archive stores a page that a server reported as not modified as a revisit without content. It stands for the
latest full response of the same address before it, provided the validators agree. That is an as-of
join by canonical address. An address with very many captures is cut into ranges of time; a revisit looks in
its own range first, and otherwise takes the last response of the ranges before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a 304 answer may update (RFC 9110, 15.4.5), and Last-Modified.
PERMITTED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
#: Query parameters that only track where a visitor came from.
TRACKING = r"(utm_[a-z]+|gclid|fbclid|ref)"


def canonical_url(url: Column) -> Column:
    """Lower-case scheme and host, without ``www.``, default port, fragment, tracking parameters and final slash; http counts as https."""
    plain = F.regexp_replace(url, r"#.*$", "")
    host = F.lower(F.regexp_extract(plain, r"^[A-Za-z]+://([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r"^www\.", ""), r":(80|443)$", "")
    rest = F.regexp_extract(plain, r"^[A-Za-z]+://[^/?]*(.*)$", 1)
    path = F.regexp_replace(F.regexp_extract(rest, r"^([^?]*)", 1), "/+$", "")
    query = F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&")
    query = F.array_join(F.array_sort(F.filter(query, lambda p: (p != "") & ~p.rlike(f"^{TRACKING}(=|$)"))), "&")
    whole = F.concat(F.lit("https://"), host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))
    return F.when(host != "", whole).otherwise(plain)


def _validators_agree(new: Column, old: Column) -> Column:
    """ETags decide where both records have one, by weak comparison; else the dates of last modification; else null."""
    tag = lambda h: F.regexp_replace(h["etag"], "^W/", "")
    return F.coalesce(tag(new) == tag(old), new["last-modified"] == old["last-modified"])


def resolve_revisits(records: DataFrame, captures_per_range: int = 5_000) -> DataFrame:
    """One row per revisit: record_id, url (canonical), base_id, status and headers.

    records: record_id (unique), kind (``response`` or ``revisit``), url, captured_at (timestamp), headers (map with
    lower-case names); other columns are ignored. base_id is the latest response captured before the
    revisit (the largest record_id of several at one time). status is ``resolved``; ``changed`` if the validators differ;
    ``unchecked`` if there are none to compare; ``missing`` without an earlier response, or with a null url or
    time. headers are those of the response with the permitted ones of the revisit put in, for resolved and unchecked revisits; else null.
    """
    own = records.select("record_id", "kind", canonical_url(F.col("url")).alias("url"), F.unix_micros("captured_at").alias("_at"))
    placed = own.where("url is not null and _at is not null")
    spans = placed.groupBy("url").agg(F.min("_at").alias("_first"), F.max("_at").alias("_last"), F.count(F.lit(1)).alias("_n"))
    part = (F.col("_at") - F.col("_first")) / (F.col("_last") - F.col("_first") + 1)
    ranged = placed.join(spans, "url").withColumn("_range", F.floor(part * F.ceil(F.col("_n") / captures_per_range)))
    response = F.when(F.col("kind") == "response", F.struct("_at", "record_id"))
    within = Window.partitionBy("url", "_range").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("url").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("url", "_range").agg(F.max(response).alias("_own"))
    ranges = ranges.select("url", "_range", F.max("_own").over(earlier).alias("_before"))
    found = (
        ranged.withColumn("_base", F.max(response).over(within))
        .where(F.col("kind") == "revisit")
        .join(ranges, ["url", "_range"])
        .select(F.col("record_id").alias("_id"), F.coalesce("_base", "_before")["record_id"].alias("base_id"))
    )
    revisits = records.where(F.col("kind") == "revisit").select("record_id", canonical_url(F.col("url")).alias("url"), F.col("headers").alias("_new"))
    bases = records.where(F.col("kind") == "response").select(F.col("record_id").alias("_base_id"), F.coalesce("headers", F.create_map().cast("map<string,string>")).alias("_old"))
    joined = revisits.join(found, F.col("record_id") == F.col("_id"), "left").join(bases, F.col("base_id") == F.col("_base_id"), "left")
    agree = _validators_agree(F.col("_new"), F.col("_old"))
    status = (
        F.when(F.col("base_id").isNull(), "missing").when(agree, "resolved").when(~agree, "changed").otherwise("unchecked")
    )
    permitted = F.map_filter(F.coalesce("_new", F.create_map().cast("map<string,string>")), lambda k, _: k.isin(*PERMITTED_HEADERS))
    merged = F.map_zip_with("_old", permitted, lambda k, old, new: F.coalesce(new, old))
    return joined.select(
        "record_id", "url", "base_id", status.alias("status"), F.when(status.isin("resolved", "unchecked"), merged).alias("headers")
    )
