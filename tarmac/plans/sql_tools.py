"""SQL conveniences: parameterised queries and SQL table functions.

Both are plain Spark SQL; parameters are bound by the parser, never pasted
into the text, so values cannot change the query's structure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_with_params(spark: SparkSession, text: str, params: dict | None = None) -> DataFrame:
    """Run SQL with named parameters (``:name`` markers) bound to values."""
    return spark.sql(text, args=params or {})


def set_variable(spark: SparkSession, name: str, type_name: str, value_sql: str) -> None:
    """Declare (or replace) a session variable and set it from a scalar expression or subquery."""
    spark.sql(f"DECLARE OR REPLACE VARIABLE {name} {type_name}")
    spark.sql(f"SET VAR {name} = ({value_sql})")


def sql_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """Register a temporary SQL table function (``RETURNS TABLE``) whose body may aggregate."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) "
              f"RETURNS TABLE ({returns}) RETURN {body}")
