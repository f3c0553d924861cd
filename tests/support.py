"""Helpers for evaluating column expressions and comparing results with each other or with DuckDB."""

import importlib
import math
from collections import Counter
from datetime import datetime, timezone

import duckdb

from shelfmatch.sources.tables import SCHEMAS


def evaluate_column(spark, column, schema, rows):
    """Evaluate a column expression on each row and return the values in input order."""
    return [
        row[0] for row in spark.createDataFrame(rows, schema).select(column).collect()
    ]


def collect_records(df):
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def get_plan_metrics(df, operator, metric):
    """Return ``metric`` for each plan node with ``operator`` in its name. ``df`` must have been executed."""

    def collect_metrics(plan):
        node_type = plan.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return collect_metrics(plan.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return collect_metrics(plan.plan())
        node_metrics = (
            [plan.metrics().apply(metric).value()] if operator in node_type else []
        )
        children = map(plan.children().apply, range(plan.children().size()))
        return node_metrics + [
            value for child in children for value in collect_metrics(child)
        ]

    return collect_metrics(df._jdf.queryExecution().executedPlan())


def run_sql(statement, data_dir):
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return the rows as dictionaries."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection.sql(statement).to_arrow_table().to_pylist()


def get_reference_sql(query):
    """Return the DuckDB reference SQL for a built-in query, or None if it has none."""
    module_name = query.__module__.replace(".queries", ".sql")
    return getattr(
        importlib.import_module(module_name), f"{query.__name__.upper()}_SQL", None
    )


def assert_same_records(actual, expected):
    """Assert that both lists contain the same records, counting duplicates and ignoring order."""
    actual = Counter(map(_comparable, actual))
    expected = Counter(map(_comparable, expected))
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:3]}; missing: {missing[:3]}"


def _comparable(value):
    if isinstance(value, dict):
        return tuple(
            (name, _comparable(field)) for name, field in sorted(value.items())
        )
    if isinstance(value, list):
        return tuple(map(_comparable, value))
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.10g}")
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value
