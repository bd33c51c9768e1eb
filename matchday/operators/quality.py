"""Validation of decoded messages and conformance to the stored tables.

Each check adds an ``array<string>`` of broken rule names (ascending, each
once; empty means the row passes).  The rules run on executors as column
expressions; only per-rule counts ever reach the driver.  A load either
fails on the first broken rule (``enforce``) or sets the bad rows aside
(``split_valid``) and writes them to a quarantine table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.config import FORM_MAX_LENGTH, NAME_MAX_LENGTH, STATUS_MAX_LENGTH
from matchday.functions.calendar import strict_date
from matchday.operators.sql_common import (
    DECODED_MATCHES,
    DECODED_STANDINGS,
    MATCH_RULES_SQL,
    MATCH_TABLE_RULES_SQL,
    SNAPSHOT_TABLE_RULES_SQL,
    STANDING_RULES_SQL,
    VALID_MATCHES,
    rule_list,
)
from matchday.schemas import MATCH_FIELDS, MATCH_NULLABLE, STANDING_FIELDS, STANDING_NULLABLE


def rule_array(rules: list[tuple[str, Column]]) -> Column:
    """Names of the broken rules, ascending; a null condition breaks nothing."""
    ordered = sorted(rules, key=lambda r: r[0])
    return F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in ordered])
    )


def _required_rules(fields, nullable) -> list[tuple[str, Column]]:
    rules = [("corrupt", F.col("corrupt"))]
    rules += [(f"{name}_null", F.col(name).isNull()) for name, _ in fields if name not in nullable]
    return rules


def match_rules() -> list[tuple[str, Column]]:
    """Decoded match rules: not corrupt, and only the scores may be null."""
    return _required_rules(MATCH_FIELDS, MATCH_NULLABLE)


def standing_rules() -> list[tuple[str, Column]]:
    """Decoded standing rules: not corrupt, and only ``form`` may be null."""
    return _required_rules(STANDING_FIELDS, STANDING_NULLABLE)


def _too_long(name: str, limit: int) -> tuple[str, Column]:
    return (f"{name}_too_long", F.char_length(F.col(name)) > limit)


def match_table_rules() -> list[tuple[str, Column]]:
    """Rules of the stored matches table: text lengths and a real date."""
    rules = [_too_long(c, NAME_MAX_LENGTH) for c in ("home_team", "away_team", "league", "country")]
    rules.append(_too_long("status", STATUS_MAX_LENGTH))
    md = F.col("match_date")
    rules.append(("match_date_invalid", md.isNotNull() & strict_date(md).isNull()))
    return rules


def snapshot_table_rules() -> list[tuple[str, Column]]:
    """Rules of the stored standings and team_metrics tables."""
    rules = [_too_long(c, NAME_MAX_LENGTH) for c in ("team", "league", "country")]
    rules.append(_too_long("form", FORM_MAX_LENGTH))
    return rules


def with_violations(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    return df.withColumn("violations", rule_array(rules))


def with_match_violations(decoded: DataFrame) -> DataFrame:
    """Decoded matches plus the combined validation and table rules."""
    return with_violations(decoded, match_rules() + match_table_rules())


def with_standing_violations(decoded: DataFrame) -> DataFrame:
    return with_violations(decoded, standing_rules() + snapshot_table_rules())


def valid_rows(df: DataFrame) -> DataFrame:
    return df.where(F.size("violations") == 0)


def invalid_rows(df: DataFrame) -> DataFrame:
    return df.where(F.size("violations") > 0)


def rule_counts(df: DataFrame) -> DataFrame:
    """One row per broken rule with the number of rows breaking it."""
    return (
        df.select(F.explode("violations").alias("rule"))
        .groupBy("rule")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def stage_counts(checked: DataFrame, topic: str, key: Sequence[str]) -> DataFrame:
    """One row: records landed, distinct and valid, and the keys of the valid ones, in one pass over the log."""
    valid_key = F.when(F.size("violations") == 0, F.struct(*key))
    records = checked.groupBy("partition", "offset").agg(F.count(F.lit(1)).alias("copies"), F.first(valid_key).alias("key"))
    return records.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("landed"), F.count(F.lit(1)).alias("records"),
        F.count("key").alias("valid"), F.count_distinct("key").alias("kept"),
    ).select(F.lit(topic).alias("topic"), "*")


class ValidationError(ValueError):
    """A batch broke validation rules and quarantine was not requested."""


def enforce(df: DataFrame, what: str) -> None:
    """Fail when any row breaks a rule; the error names the rules and counts."""
    counts = rule_counts(df).orderBy("rule").collect()
    if counts:
        detail = ", ".join(f"{r.rule}={r.records}" for r in counts)
        raise ValidationError(f"{what}: rows break validation rules: {detail}")


def quarantine_rows(checked: DataFrame) -> DataFrame:
    """Rows set aside, with their raw bytes as text and the broken rules.

    Landed copies of a record are removed here, on the invalid rows only.
    """
    return invalid_rows(checked).dropDuplicates(["topic", "partition", "offset"]).select(
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "violations",
    )


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Quarantined records per run, topic and broken rule; copies and repeated names count once."""
    rules = quarantine.select("run_ts", "topic", "partition", "offset", F.explode("violations").alias("rule"))
    return rules.where("rule is not null").distinct().groupBy("run_ts", "topic", "rule").agg(
        F.count(F.lit(1)).alias("records")
    )


# Reference SQL (DuckDB over the stored tables) of the rule checks.
QUARANTINE_SUMMARY_SQL = """SELECT run_ts, topic, rule, count(*) AS records
FROM (SELECT DISTINCT run_ts, topic, "partition", "offset", unnest(violations) AS rule FROM quarantine)
WHERE rule IS NOT NULL GROUP BY ALL"""

VALIDATE_MATCHES_SQL = f"""WITH {DECODED_MATCHES}
SELECT "partition", "offset", {rule_list(MATCH_RULES_SQL)} AS violations FROM dec"""

VALIDATE_STANDINGS_SQL = f"""WITH {DECODED_STANDINGS}
SELECT "partition", "offset", {rule_list(STANDING_RULES_SQL)} AS violations FROM dec"""

CONFORM_MATCHES_SQL = f"""WITH {DECODED_MATCHES}
SELECT "partition", "offset", {rule_list(MATCH_TABLE_RULES_SQL)} AS violations FROM dec"""

CONFORM_SNAPSHOT_SQL = f"""WITH {DECODED_STANDINGS}
SELECT "partition", "offset", {rule_list(SNAPSHOT_TABLE_RULES_SQL)} AS violations FROM dec"""

QUARANTINE_BAD_MESSAGES_SQL = f"""WITH {VALID_MATCHES.split(",\nvalid AS")[0]}
SELECT "partition", "offset",
       CASE WHEN "key" IS NOT NULL THEN decode("key") END AS "key",
       CASE WHEN "value" IS NOT NULL THEN decode("value") END AS "value",
       violations
FROM chk WHERE len(violations) > 0"""
