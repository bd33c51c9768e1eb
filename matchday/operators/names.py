"""Team name variants: names that differ only in case, spacing or Unicode form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.operators.sql_common import DECODED_STANDINGS


def _normalized_name_udf():
    """NFC form, trimmed, inner white space collapsed to one space, lower case."""

    # Built in a closure so executors need only the standard library.
    def normalize(names):
        import re
        import unicodedata

        def one(name):
            if name is None:
                return None
            return re.sub(r"\s+", " ", unicodedata.normalize("NFC", name).strip()).lower()

        return names.map(one)

    return F.pandas_udf(normalize, "string")


def team_name_variants(names: DataFrame) -> DataFrame:
    """Groups of distinct raw names (column ``name``) sharing one normalized form.

    Names are made distinct first, so the Python step sees each spelling
    once; Spark has no Unicode normalization function of its own.
    """
    distinct = names.where(F.col("name").isNotNull()).distinct()
    keyed = distinct.withColumn("normalized", _normalized_name_udf()(F.col("name")))
    grouped = keyed.groupBy("normalized").agg(
        F.array_sort(F.collect_list("name")).alias("variants")
    )
    return grouped.withColumn("n_variants", F.size("variants").cast("int")).where(F.col("n_variants") >= 2)


# Reference SQL (DuckDB over the stored tables).
TEAM_NAME_VARIANTS_SQL = f"""WITH {DECODED_STANDINGS},
names AS (
  SELECT home_team AS name FROM matches UNION SELECT away_team FROM matches
  UNION SELECT team FROM dec WHERE team IS NOT NULL
),
keyed AS (
  SELECT DISTINCT name, lower(regexp_replace(regexp_replace(nfc_normalize(name), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS normalized
  FROM names WHERE name IS NOT NULL
)
SELECT normalized, list_sort(list(name)) AS variants, CAST(count(*) AS INTEGER) AS n_variants
FROM keyed GROUP BY normalized HAVING count(*) >= 2"""
