"""Helpers for selecting, renaming, casting and unpivoting columns."""

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from modelyard.functions.columns import ColumnLike, as_column
from modelyard.functions.parsing import parse_decimal


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def columns_except(df: DataFrame, *excluded: str) -> list[str]:
    """Return the column names not in ``excluded``, in schema order."""
    return [name for name in df.columns if name not in excluded]


def validate_required_columns(df: DataFrame, required_cols: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing all missing required columns, if there are any."""
    if missing := [name for name in required_cols if name not in df.columns]:
        raise ValueError(f"missing columns {missing}; the table has {df.columns}")


def normalise_names(df: DataFrame) -> DataFrame:
    """Lower-case the column names and replace spaces and dots with underscores."""
    names = [re.sub(r"[ .]", "_", name.lower()) for name in df.columns]
    if len(set(names)) < len(names):
        raise ValueError(f"column names collide once normalised: {df.columns}")
    return df.toDF(*names)


def cast_columns(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Cast the given columns, skipping missing ones. Values that cannot be cast become null."""
    return df.withColumns(
        {
            name: df[name].try_cast(dtype)
            for name, dtype in dtypes.items()
            if name in df.columns
        }
    )


def to_numeric_columns(df: DataFrame, columns: Iterable[str]) -> dict[str, Column]:
    """Return expressions that convert each column to double. Strings are parsed only if they are plain decimals."""
    string_cols = text_columns(df)
    return {
        name: parse_decimal(name) if name in string_cols else F.col(name).cast("double")
        for name in columns
    }


def stack_rows(rows: Sequence[Sequence[Column]], *names: str) -> Column:
    """Build a ``stack`` expression that expands each input row into ``rows``, with the given column names."""
    return F.stack(F.lit(len(rows)), *[expr for row in rows for expr in row]).alias(
        *names
    )


def melt(
    df: DataFrame,
    columns: Mapping[str, ColumnLike] | Sequence[str],
    id_cols: Sequence[ColumnLike] = (),
    name: str = "feature",
) -> DataFrame:
    """Unpivot ``columns`` into ``name`` and ``value``, one row per input row and column. Types must be compatible.

    Long format lets a single aggregation cover any number of columns.
    """
    columns = (
        columns
        if isinstance(columns, Mapping)
        else {column: column for column in columns}
    )
    value_exprs = [
        as_column(expr).alias(f"_cell_{index}")
        for index, expr in enumerate(columns.values())
    ]
    wide_df = df.select(*id_cols, *value_exprs)
    value_cols = [
        F.col(f"_cell_{index}").alias(key) for index, key in enumerate(columns)
    ]
    return wide_df.unpivot(wide_df.columns[: len(id_cols)], value_cols, name, "value")


def melt_numbers(
    df: DataFrame,
    columns: Iterable[str],
    id_cols: Sequence[ColumnLike] = (),
    name: str = "feature",
) -> DataFrame:
    """Convert numeric or numeric-string columns to double and unpivot them with ``melt``."""
    return melt(df, to_numeric_columns(df, columns), id_cols, name)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames with ``union_all``, prepending each one's mapping key as ``label_col``."""
    return union_all(
        *[df.select(F.lit(key).alias(label_col), "*") for key, df in dfs.items()]
    )
