"""Spark catalog views that expose the warehouse to SQL users and other applications."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession


def quote_identifier(identifier: str) -> str:
    """Quote an identifier for Spark SQL."""
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def expression_to_sql(df: DataFrame, expression: Column) -> str:
    """Resolve a column expression against ``df`` and render it as SQL for reuse in a view."""
    plan = df.select(expression.alias("value"))._jdf.queryExecution().analyzed()
    return plan.expressions().head().child().sql()


@dataclass(frozen=True)
class View:
    """A database-qualified view name in the Spark catalog."""

    database: str
    name: str

    def __str__(self) -> str:
        return f"{quote_identifier(self.database)}.{quote_identifier(self.name)}"

    def define(
        self,
        spark: SparkSession,
        query: str,
        description: str,
        column_comments: Mapping[str, str],
    ) -> None:
        """Create or replace the view, with comments on the view and each of its columns."""
        column_defs = (
            f"{quote_identifier(name)} COMMENT {_quote_literal(comment)}"
            for name, comment in column_comments.items()
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(self.database)}")
        spark.sql(
            f"CREATE OR REPLACE VIEW {self} ({', '.join(column_defs)})"
            f" COMMENT {_quote_literal(description)} AS {query}"
        )
