"""matchday: football league analytics on Apache Spark.

The package turns a football results feed into analysis-ready tables:

* landed API responses are triaged, flattened and published as keyed JSON
  messages on two topics (``matches-raw`` and ``standings-raw``);
* the topics are decoded, validated, deduplicated and loaded into a current
  ``matches`` table (by merge) and into dated ``standings`` and
  ``team_metrics`` snapshots;
* reports (league table, top scoring teams, form grid) and season analytics
  are computed from the stored tables.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans the work and it runs on executors.  The
``plans`` package wires operators into jobs and ``streaming`` runs the same
loads incrementally with Structured Streaming.
"""

__version__ = "0.1.0"
