"""Define the seven usage views and run SQL against them.

A view created from a DataFrame pins the file listing at creation time. These views are defined in
SQL instead, which Spark re-resolves on every read, so they always reflect the latest data. Each
view returns the same rows as the corresponding function in ``credlens.operators.usage``.
"""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from credlens.execution.tasks import run_concurrently
from credlens.functions.hosts import HOST_PREFIXES, WEB_SCHEMES
from credlens.operators import usage
from credlens.schemas import Tables
from credlens.settings import UNKNOWN
from credlens.sources.catalog_views import define_catalog_view, qualify_view_name
from credlens.sources.session_views import create_or_replace_view
from credlens.sources.table_folder import TableFolder
from credlens.sources.warehouse import Warehouse


def _any_of(prefixes: Sequence[str]) -> str:
    return "|".join(map(re.escape, prefixes))


def _base_domain(host_expr: str) -> str:
    subdomain_pattern = r"(?:.*\.(?=[^.]+\.[^.]+\z))?"
    pattern = f"(?s)(?:{_any_of(HOST_PREFIXES)})?{subdomain_pattern}(.*)"
    return f"regexp_extract({host_expr}, r'{pattern}', 1)"


_HOST_SQL = (
    f"lower(regexp_extract(service_url, r'(?:{_any_of(WEB_SCHEMES)})?([^/]*)', 1))"
)


@dataclass(frozen=True)
class UsageView:
    """Row counts of ``table``, filtered by ``condition``, grouped by ``expression`` as ``key``."""

    operator: Callable[[DataFrame], DataFrame]
    table: str
    key: str
    expression: str
    condition: str
    count: str = "leak_count"

    def sql(self, database: str | None = None) -> str:
        """Return the view SQL, reading from ``database`` if given, otherwise from the session."""
        table = qualify_view_name(database, self.table) if database else self.table
        agg_exprs = [f"count(*) AS {self.count}"]
        if self.table != "records":
            agg_exprs.append("count(DISTINCT record_id) AS distinct_records")
        # explode() blocks predicate pushdown on label, which would evaluate the expression twice.
        return f"""
            SELECT label AS {self.key}, {", ".join(agg_exprs)}
            FROM {table} LATERAL VIEW explode(array({self.expression})) AS label
            WHERE {self.condition}
            GROUP BY label
            ORDER BY 2 DESC, 1"""


VIEWS = {
    "vw_top_domains": UsageView(
        operator=usage.domain_usage,
        table="domain_names",
        key="domain_clean",
        expression="lower(trim(domain))",
        condition="domain <> ''",
    ),
    "vw_password_frequency": UsageView(
        operator=usage.password_frequency,
        table="passwords",
        key="password",
        expression="password",
        condition="password <> ''",
        count="occurrences",
    ),
    "vw_country_stats": UsageView(
        operator=usage.country_stats,
        table="records",
        key="country_clean",
        expression=f"if(trim(country) <> '', trim(country), '{UNKNOWN}')",
        condition="true",
        count="record_count",
    ),
    "vw_service_usage": UsageView(
        operator=usage.service_usage,
        table="services",
        key="service_clean",
        expression="lower(trim(service_url))",
        condition="service_url <> ''",
    ),
    "vw_service_host_usage": UsageView(
        operator=usage.service_host_usage,
        table="services",
        key="host",
        expression=_HOST_SQL,
        condition="service_url <> ''",
    ),
    "vw_service_domain_usage": UsageView(
        operator=usage.service_domain_usage,
        table="services",
        key="base_domain",
        expression=_base_domain(_HOST_SQL),
        condition="label <> ''",
    ),
    "vw_domain_base_usage": UsageView(
        operator=usage.domain_base_usage,
        table="domain_names",
        key="base_domain",
        expression=_base_domain("lower(trim(domain))"),
        condition="label <> ''",
    ),
}


def view_tables(tables: Tables) -> dict[str, DataFrame]:
    """Return all seven views as DataFrames over one table snapshot, without registering them."""
    return {name: view.operator(tables[view.table]) for name, view in VIEWS.items()}


def publish_usage_views(
    source: Warehouse | TableFolder, names: Iterable[str] = VIEWS
) -> None:
    """Create or replace the usage views and the base table views they depend on."""
    names, spark = list(names), source.spark
    source.publish_views({VIEWS[name].table for name in names})
    run_concurrently(
        spark,
        lambda name: create_or_replace_view(spark, name, VIEWS[name].sql()),
        names,
    )


def share_usage_views(warehouse: Warehouse, database: str) -> list[str]:
    """Register the usage and base table views in ``database`` and return the usage view names.

    The views outlive the session if the catalog is persistent. See ``Warehouse.share_views``.
    """
    warehouse.share_views({view.table for view in VIEWS.values()}, database)
    view_queries = {
        qualify_view_name(database, name): view.sql(database)
        for name, view in VIEWS.items()
    }
    for name, query in view_queries.items():
        define_catalog_view(warehouse.spark, name, query, warehouse.root.uri)
    return list(view_queries)


def run_sql(
    source: Warehouse | TableFolder,
    sql: str,
    parameters: Mapping[str, Any] | list[Any] | None = None,
) -> DataFrame:
    """Run a SQL query after registering the source tables and usage views it references.

    ``parameters`` are bound to ``:name`` or ``?`` markers and never interpolated into the SQL.
    """
    sql_tokens = set(re.findall(r"\w+", sql.lower()))
    source.publish_views(sql_tokens.intersection(source.table_names()))
    publish_usage_views(source, sql_tokens.intersection(VIEWS))
    return source.spark.sql(sql, args=parameters)
