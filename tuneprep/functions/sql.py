"""Helpers for Spark SQL expression strings, which reach the JVM in a single call regardless of length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_sql_literal(value: str | bool | None) -> str:
    """Format a value as a SQL literal. Strings are hex-encoded to avoid escaping."""
    if isinstance(value, str):
        return f"CAST(X'{value.encode().hex()}' AS STRING)"
    return "NULL" if value is None else str(value)


def aliased_exprs(**formulas: str) -> list[Column]:
    """Convert each SQL expression to a column aliased to its keyword."""
    return [F.expr(f"{expr} AS {name}") for name, expr in formulas.items()]


def with_formulas(df: DataFrame, **formulas: str) -> DataFrame:
    """Add or replace a column for each SQL expression."""
    return df.withColumns({name: F.expr(expr) for name, expr in formulas.items()})


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns with the same names."""
    struct_df = df.withColumn("_fields", struct)
    field_names = struct_df.schema["_fields"].dataType.names
    return with_formulas(
        struct_df, **{name: f"_fields.{name}" for name in field_names}
    ).drop("_fields")
