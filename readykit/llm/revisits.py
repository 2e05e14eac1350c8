"""Give crawl records that say "not modified" the response they stand for.

A crawler stores such a revisit without a body.  The body is that of the latest
earlier full response from the same canonical URL, if the validators of both agree,
and the revisit's newer headers replace those of the stored response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readykit.session import cut_lineage

#: Headers of a 304 that describe its own transfer or the missing body, and so never replace stored ones.
KEPT_HEADERS = [
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "proxy-connection", "te", "trailer",
    "transfer-encoding", "upgrade",
]
#: Query parameters that only track where a visitor came from.
TRACKING = r"^(utm_\w+|fbclid|gclid)(=|$)"
SLICES = 64


def canonical_url(url: Column) -> Column:
    """One spelling for all addresses of a page: no scheme, user, `www.`, default port, fragment,
    tracking parameter or last slash; host in lower case; parameters in order."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?@]*@)?", "")
    host = F.regexp_replace(F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.", ""), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.array_sort(F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def header(headers: Column, name: str) -> Column:
    """Value of the first header of that name, in any case, or null."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def validators_agree(response: Column, revisit: Column) -> Column:
    """Compare entity tags (weakly), or modification dates if one side has no tag.  Without a common validator nothing speaks against."""
    tag = lambda headers: F.regexp_replace(header(headers, "etag"), "^W/", "")
    date = lambda headers: header(headers, "last-modified")
    return F.coalesce(tag(response) == tag(revisit), date(response) == date(revisit), F.lit(True))


def merged_headers(response: Column, revisit: Column) -> Column:
    """The stored headers, with those replaced that the revisit may update."""
    updates = F.filter(revisit, lambda h: ~F.lower(h["name"]).isin(KEPT_HEADERS))
    names = F.transform(updates, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(response, lambda h: ~F.array_contains(names, F.lower(h["name"]))), updates)


def resolve_revisits(captures: DataFrame, slices: int = SLICES) -> DataFrame:
    """One row per revisit: capture_id, canonical, response_id, outcome and headers.

    captures: capture_id, url, captured_at (timestamp), is_revisit (boolean; null
    counts as a response) and headers (array of name and value; null counts as none).
    A response at the very time of a revisit is not earlier; of several at the latest
    earlier time the one with the largest id is taken.  outcome: `resolved`; or
    `changed` (validators differ) or `missing` (no earlier response, or url or time is
    null), where response_id is null and the headers are the revisit's own.

    The table's times are cut into `slices` ranges of about equal counts, and a URL is
    searched range by range, so one URL with a large share of all captures is spread
    over tasks; each range hands on only its last response.
    """
    none = F.array().cast("array<struct<name:string,value:string>>")
    rows = cut_lineage(captures.select(
        "capture_id", canonical_url(F.col("url")).alias("canonical"), F.unix_micros(F.col("captured_at").cast("timestamp")).alias("at"),
        F.coalesce("is_revisit", F.lit(False)).alias("is_revisit"),
        F.coalesce(F.transform("headers", lambda h: F.struct(h["name"].alias("name"), h["value"].alias("value"))), none).alias("headers")))
    shares = [k / slices for k in range(1, slices)]
    edges = sorted(set(rows.approxQuantile("at", shares, 1 / (4 * slices)))) if shares else []
    part = F.size(F.filter(F.array(*[F.lit(int(e)) for e in edges]).cast("array<bigint>"), lambda e: F.col("at") >= e))
    known = rows.where("canonical is not null and at is not null").withColumn("slice", part)
    response = F.when(~F.col("is_revisit"), F.struct(F.col("capture_id").alias("id"), F.col("headers")))
    rank = F.when(~F.col("is_revisit"), F.struct("at", "capture_id"))
    earlier = Window.partitionBy("canonical", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    revisits = known.withColumn("original", F.max_by(response, rank).over(earlier)).where("is_revisit")
    last = known.groupBy("canonical", "slice").agg(F.max_by(response, rank).alias("last"))
    before = Window.partitionBy("canonical").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    handed = cut_lineage(last.withColumn("handed", F.last("last", ignorenulls=True).over(before)).where("handed is not null").select("canonical", "slice", "handed"))
    found = revisits.join(handed, ["canonical", "slice"], "left").select("capture_id", "canonical", "headers", F.coalesce("original", "handed").alias("original"))
    lost = rows.where("is_revisit and (canonical is null or at is null)").select("capture_id", "canonical", "headers", F.lit(None).alias("original"))
    agree = validators_agree(F.col("original.headers"), F.col("headers"))
    outcome = F.when(F.col("original").isNull(), "missing").when(agree, "resolved").otherwise("changed")
    resolved = F.col("outcome") == "resolved"
    return found.union(lost).withColumn("outcome", outcome).select(
        "capture_id", "canonical", F.when(resolved, F.col("original.id")).alias("response_id"), "outcome",
        F.when(resolved, merged_headers(F.col("original.headers"), F.col("headers"))).otherwise(F.col("headers")).alias("headers"))
