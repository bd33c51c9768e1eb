"""The report job: the three datasets behind the report's charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchday.operators.reports import form_grid, league_table, top_scoring_teams


def report_datasets(standings: DataFrame, metrics: DataFrame) -> dict[str, DataFrame]:
    return {
        "league_table": league_table(standings),
        "top_scoring_teams": top_scoring_teams(metrics),
        "form_grid": form_grid(metrics),
    }


def build_report(spark: SparkSession, standings: DataFrame, metrics: DataFrame, out_dir: str) -> DataFrame:
    """Write the league table, top scoring teams and form grid under ``out_dir``.

    Returns one row per dataset with its row count and folder, read back.
    """
    rows = []
    for name, df in report_datasets(standings, metrics).items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "dataset string, rows bigint, path string")
