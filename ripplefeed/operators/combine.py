"""Helpers for combining DataFrames and conditions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that it can prune joins and unions with it."""
    return spark.range(0).select(F.inline(F.lit(None).cast(ArrayType(schema)))).limit(0)


def named(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def get_max_value(df: DataFrame, column: str) -> Any:
    """Return the maximum value in a control table column, or None. Unlike `max`, this avoids a shuffle."""
    max_row = df.select(column).orderBy(F.desc(column)).first()
    return max_row[0] if max_row else None


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_tag(tag_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames as in `union_all`, prepending a `tag_column` that identifies each row's source."""
    return union_all(
        df.select(F.lit(name).alias(tag_column), "*") for name, df in dfs.items()
    )


def explode_cases(tag_column: str, cases: Mapping[str, Mapping[str, Column]]) -> Column:
    """Return a generator expression that emits one row per case: its name in `tag_column`, followed by its columns.

    This computes results for multiple consumers in a single scan of a large table.
    """
    structs = [
        F.struct(
            F.lit(case).alias(tag_column),
            *(value.alias(name) for name, value in columns.items())
        )
        for case, columns in cases.items()
    ]
    return F.inline(F.array(*structs))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; evaluates to true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; evaluates to false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, join_keys: Iterable[str]
) -> Column:
    """Build a null-safe equi-join condition on `join_keys`."""
    return all_of(left[key].eqNullSafe(right[key]) for key in join_keys)
