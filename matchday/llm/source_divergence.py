"""Audit how far the word use of sources differs, language by language.

Only terms that enough documents of a language share are compared.  Most distinct terms of a large
corpus are rare, so they are found by refining prefixes:

1.  Every task counts the terms of its documents by language and source, and those counts are
    written once.  A document's terms are sorted, and each knows how many levels of prefixes it
    shares with the term before it; so a document is counted once for a prefix, however many of
    its terms begin with it.
2.  Prefixes grow from level to level.  One that begins the terms of too few documents is
    discarded with all terms below it, until only complete terms are left.  A bitmap of fixed size
    carries the prefixes that stay; it may let a rare term through, never drop a frequent one.
3.  The terms left are counted exactly, and sources compared by the shares of those they use.

Shares are whole billionths, each count raised by one so that none is zero: ``1 + 10^9 (count + 1)
div (all counts + kept terms)``.  The distance of share ``p`` from ``q`` is ``(p - q)^2 div q``.

Defined results: null text, language or source is read as ''; every row is a document of its own,
repeated ones too; a group without terms still has its row for each other source of the language,
of value 0 if the language keeps no term; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchday.llm.text_arrays import LOWER
from matchday.llm.thinning import possible_members
from matchday.sources.storage import write_once

# Lower-cases A-Z and turns every other ASCII sign into a blank.
LETTERS = bytes(b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in LOWER)
# Bytes of the prefixes of each level.
LEVELS = [8 << level for level in range(24)]
# Distinct terms that a task holds before it hands them on.
HELD_TERMS = 1_000_000


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, shared, docs, times`` as single tasks count them.

    ``shared`` is the number of levels on which the term's prefix already began an earlier term of
    the same document.
    """

    def levels_shared(term: bytes, before: bytes) -> int:
        return next(i for i, size in enumerate(LEVELS) if term[:size] != before[:size])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), found in held.items():
                more = again[lang, source]
                yield pa.RecordBatch.from_pydict({
                    "lang": [lang] * len(found), "source": [source] * len(found),
                    "term": [key[:-1] for key in found], "shared": [key[-1] for key in found],
                    "docs": list(found.values()), "times": [n + more.get(key, 0) for key, n in found.items()],
                }, schema=layout)

        held: dict[tuple[str, str], Counter] = defaultdict(Counter)
        again: dict[tuple[str, str], Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text")), strict=True):
                group = lang.as_py(), source.as_py()
                uses = Counter(text.as_py().encode().translate(LETTERS).split())
                terms = sorted(uses)
                # The last byte of a key is the number of shared levels.
                keys = [
                    term + (b"\0" if term[:first] != before[:first] else bytes([levels_shared(term, before)]))
                    for term, before in zip(terms, [b"", *terms])
                ]
                held[group].update(keys)
                more = again[group]
                for term, key in zip(terms, keys):
                    if (n := uses[term]) > 1:
                        more[key] += n - 1
                if sum(map(len, held.values())) >= HELD_TERMS:
                    yield from counted()
                    held.clear()
                    again.clear()
        yield from counted()

    first = LEVELS[0]
    layout = pa.schema([
        ("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()),
        ("shared", pa.int32()), ("docs", pa.int64()), ("times", pa.int64()),
    ])
    return docs.mapInArrow(count, "lang string, source string, term binary, shared int, docs long, times long")


def refine_prefixes(counts: DataFrame, least_docs: int) -> DataFrame:
    """``counts`` without most terms that fewer than ``least_docs`` documents of their language hold."""
    size = F.octet_length("term")
    complete = 0
    for level, end in enumerate(LEVELS):
        counts = counts.withColumn("prefix", F.xxhash64("lang", F.substring("term", 1, end)))
        holders = F.sum(F.when(F.col("shared") <= level, F.col("docs"))).alias("holders")
        begun = counts.where(size > complete).groupBy("prefix").agg(holders, F.max(size).alias("longest"))
        begun = write_once(begun.where(F.col("holders") >= least_docs).select("prefix", "longest"), "frequent-prefixes")
        counts = possible_members(counts, begun, "prefix", always=size <= complete)
        complete = end
        if begun.where(F.col("longest") > end).isEmpty():
            break
    return counts.drop("prefix")


def shares(count: str, size: str, terms: str) -> Column:
    """A term's share in whole billionths, exact for counts of any size."""
    usual = f"1000000000L * ({count} + 1) DIV ({size} + {terms})"
    large = f"CAST(1000000000 AS DECIMAL(10, 0)) * ({count} + 1) DIV ({size} + {terms})"
    return F.expr(f"1 + IF({count} < 9000000000L, {usual}, {large})")


def distance(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) DIV {q}")


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """How each source's words differ from the other sources and from the whole of its language.

    ``part`` is ``pair`` for a row on each other source of the language, with the distance summed over
    all kept terms, or ``term`` for one of the ``top`` terms that the source uses most beyond the
    language's share.  ``rank`` orders the items of each source and part by falling ``value``.
    """
    group = ["lang", "source"]
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*group, "text")))
    counts = write_once(term_counts(docs), "term-counts")
    # All counts of a term meet in one place: few rows, as tasks have added up their documents.
    frequent = refine_prefixes(counts, least_docs).repartition("lang", "term")
    frequent = frequent.groupBy(*group, "term").agg(F.sum("docs").alias("docs"), F.sum("times").alias("n"))
    term = Window.partitionBy("lang", "term")
    used = frequent.withColumns({"lang_docs": F.sum("docs").over(term), "lang_n": F.sum("n").over(term)})
    used = write_once(used.where(F.col("lang_docs") >= least_docs).drop("docs", "lang_docs"), "kept-terms")

    langs = used.groupBy("lang", "term").agg(F.first("lang_n").alias("lang_n")).groupBy("lang")
    langs = langs.agg(F.sum("lang_n").alias("lang_size"), F.count(F.lit(1)).alias("terms"))
    sizes = used.groupBy(*group).agg(F.sum("n").alias("size"), F.count(F.lit(1)).alias("own"))
    groups = docs.select(*group).distinct().join(sizes, group, "left").join(langs, "lang", "left").na.fill(0)
    # One row for each source and language, whatever the number of documents.
    groups = write_once(groups.withColumn("unused", F.when(F.col("terms") > 0, shares("0L", "size", "terms"))), "source-sizes")

    terms = used.join(groups, group).withColumn("p", shares("n", "size", "terms"))
    above = terms.withColumn("q", shares("lang_n", "lang_size", "terms")).where("p > q")
    above = above.select(*group, F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), distance("p", "q").alias("value"))
    pairs = source_pairs(terms.select(*group, "term", "p", "unused"), groups)
    best = Window.partitionBy(*group).orderBy(F.desc("value"), "item")
    ranked = pairs.withColumn("rank", F.row_number().over(best))
    return ranked.unionByName(above.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top))


def source_pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """The distance of each source from each other one of its language, over all kept terms.

    Only terms that both sources use are met one by one.  A source has the same share, ``unused``, of
    every term it lacks, so the other terms are added up by distinct share, or by their number.
    """
    pair = ["lang", "source", "item"]
    one = groups.select("lang", "source", "own", "unused", "terms")
    other = groups.select("lang", *(F.col(c).alias(f"o_{c}") for c in ("source", "own", "unused")))

    # As if no term were used by both: the rows of terms that neither uses, then those of one.
    neither = one.join(other, "lang").where("source <> o_source").select(
        "lang", "source", F.col("o_source").alias("item"), F.lit(0).cast("long").alias("value"),
        (F.col("terms") - F.col("own") - F.col("o_own")).alias("lacking"), distance("unused", "o_unused").alias("apart"),
    )
    steps = terms.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("n"))
    steps = steps.join(other, "lang").where("source <> o_source").groupBy("lang", "source", "o_source")
    steps = steps.agg(F.sum(F.col("n") * distance("p", "o_unused")).alias("there"), F.sum(F.col("n") * distance("o_unused", "p")).alias("back"))

    # Terms that both use were counted twice above, against shares that do not apply.
    x = terms.select("lang", "term", "source", "p", "unused")
    y = terms.select("lang", "term", *(F.col(c).alias(f"o_{c}") for c in ("source", "p", "unused")))
    both = x.join(y, ["lang", "term"]).where("source < o_source").groupBy("lang", "source", "o_source").agg(
        F.sum(distance("p", "o_p") - distance("p", "o_unused") - distance("unused", "o_p")).alias("there"),
        F.sum(distance("o_p", "p") - distance("o_p", "unused") - distance("o_unused", "p")).alias("back"),
        F.count(F.lit(1)).alias("lacking"),
    )

    def both_ways(sums: DataFrame, lacking: Column) -> DataFrame:
        rows = [
            F.struct(F.col(a).alias("source"), F.col(b).alias("item"), F.col(value).alias("value"), lacking.alias("lacking"))
            for a, b, value in (("source", "o_source", "there"), ("o_source", "source", "back"))
        ]
        return sums.select("lang", F.inline(F.array(*rows))).withColumn("apart", F.lit(None).cast("long"))

    parts = neither.unionByName(both_ways(steps, F.lit(0).cast("long"))).unionByName(both_ways(both, F.col("lacking")))
    total = F.sum("value") + F.coalesce(F.sum("lacking") * F.max("apart"), F.lit(0))
    return parts.groupBy(*pair).agg(total.alias("value")).select("lang", "source", F.lit("pair").alias("part"), "item", "value")


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of the sources of all stored documents."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS MATERIALIZED (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text
  FROM documents
), words AS MATERIALIZED (
  SELECT lang, source, doc, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x60\x7B-\x7F]+')) AS term
  FROM docs
), kept AS MATERIALIZED (
  SELECT lang, term, count(*) AS lang_n FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 3
), langs AS (
  SELECT lang, sum(lang_n)::hugeint AS lang_size, count(*) AS terms FROM kept GROUP BY lang
), used AS (
  SELECT lang, source, term, count(*) AS n FROM words JOIN kept USING (lang, term) GROUP BY ALL
), sizes AS (
  SELECT lang, source, sum(n)::hugeint AS size FROM used GROUP BY ALL
), share AS MATERIALIZED (
  SELECT g.lang, g.source, k.term, coalesce(u.n, 0) AS n,
         1 + (1000000000::hugeint * (coalesce(u.n, 0) + 1)) // (coalesce(s.size, 0) + l.terms) AS p,
         1 + (1000000000::hugeint * (k.lang_n + 1)) // (l.lang_size + l.terms) AS q
  FROM (SELECT DISTINCT lang, source FROM docs) g
  JOIN kept k USING (lang) JOIN langs l USING (lang)
  LEFT JOIN sizes s USING (lang, source) LEFT JOIN used u USING (lang, source, term)
), found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0) AS value
  FROM (SELECT DISTINCT lang, source FROM docs) a
  JOIN (SELECT DISTINCT lang, source FROM docs) b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN (
    SELECT x.lang, x.source, y.source AS other, sum((x.p - y.p) * (x.p - y.p) // y.p) AS value
    FROM share x JOIN share y ON x.lang = y.lang AND x.term = y.term AND x.source <> y.source GROUP BY ALL
  ) d ON d.lang = a.lang AND d.source = a.source AND d.other = b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM share WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::bigint AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::integer AS rank
FROM found QUALIFY part = 'pair' OR rank <= 200
"""
