"""Resolve not-modified captures of web pages to the full response they stand for.

A crawler that is told "not modified" stores a revisit record without a body.  It is joined to
the latest earlier full response of the same canonical URL.  If the validators agree, the
response's body and headers are taken, with those headers renewed that a 304 answer may renew.

The lookup runs over daily slices of each URL, so a page captured very often is shared out.

Defined results: records without URL or time are never matched; a response of the same instant
counts as earlier; among equal times the greatest ``record_id`` wins; repeated revisits get
equal results, and a response that is stored twice counts once; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.operators.ordering import chunked_running_max

# Headers that a 304 answer may renew in the stored response.
RENEWED = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]
VALIDATORS = ["etag", "last-modified"]
DAY = 2 * 24 * 60 * 60 * 1_000_000  # in steps of half a microsecond


def canonical_url(url: Column) -> Column:
    """One spelling for a page: no scheme, ``www``, usual port, fragment or last slash; sorted parameters."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "^(?i:https?)://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, "^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(bare, r"\?(.+)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def lower_keys(headers: Column) -> Column:
    """Headers with lower-case names; the last of several spellings stays."""
    pairs = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.array_distinct(F.transform(pairs, lambda p: F.lower(p.key)))

    def value(name: Column) -> Column:
        return F.element_at(F.filter(pairs, lambda p: F.lower(p.key) == name), -1).value

    return F.map_from_arrays(names, F.transform(names, value))


def strong(validator: Column) -> Column:
    """A validator without the mark of a weak one, which a 304 answer may add or leave out."""
    return F.regexp_replace(validator, "^W/", "")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit: ``outcome``, the response it refers to, merged ``headers`` and ``body``.

    ``captures`` has ``record_id, url, captured_at, kind`` ("response" or "revisit"), ``headers``,
    ``digest`` and ``body``.  Outcomes: "resolved", "changed" (a validator or the digest differs)
    and "missing" (no earlier response).
    """
    rows = captures.select(
        "record_id", canonical_url(F.col("url")).alias("page"), "captured_at", "kind", lower_keys(F.col("headers")).alias("headers"), "digest"
    )
    revisit = F.col("kind") == "revisit"
    marks = [F.element_at("headers", name).alias(name.replace("-", "_")) for name in VALIDATORS]
    full = F.when(F.col("kind") == "response", F.struct("captured_at", "record_id", "digest", *marks))
    timed = rows.withColumns({"full": full, "step": F.unix_micros("captured_at") * 2 + revisit.cast("int")})
    matched = chunked_running_max(timed.drop("headers").where("page is not null and step is not null"), ["page"], "step", "full", "found", DAY)
    found = matched.where(revisit).select("record_id", "found").dropDuplicates(["record_id"])

    revisits = rows.where(revisit).join(found, "record_id", "left")
    differs = [F.col("digest") != F.col("found.digest")] + [
        strong(F.element_at("headers", name)) != strong(F.col(f"found.{name.replace('-', '_')}")) for name in VALIDATORS
    ]
    changed = F.array_contains(F.array(*[F.coalesce(d, F.lit(False)) for d in differs]), True)
    judged = revisits.select(
        "record_id", "page", "captured_at", F.col("headers").alias("renewed"),
        F.when(F.col("found").isNull(), "missing").when(changed, "changed").otherwise("resolved").alias("outcome"),
        F.col("found.record_id").alias("response_id"),
    )
    responses = captures.where("kind = 'response'").dropDuplicates(["record_id"])
    stored = responses.select(
        F.col("record_id").alias("stored_id"), lower_keys(F.col("headers")).alias("headers"), "body"
    )
    joined = judged.join(stored, (F.col("response_id") == F.col("stored_id")) & (F.col("outcome") == "resolved"), "left")
    newer = F.map_filter("renewed", lambda name, _: name.isin(RENEWED))
    kept = F.map_filter("headers", lambda name, _: ~F.array_contains(F.map_keys(newer), name))
    return joined.select(
        "record_id", "page", "captured_at", "outcome", "response_id", F.map_concat(kept, newer).alias("headers"), "body"
    )
