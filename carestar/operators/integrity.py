"""Key, presence, width and reference checks as table operators.

Parquet tables do not enforce primary keys, NOT NULL or column widths, so the
loads check them explicitly. Each check returns the violating rows or counts
as a DataFrame; ``enforce`` turns a report into a failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.functions.text import fold


class IntegrityError(RuntimeError):
    """A load check found violating rows; nothing was published."""


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values (folded) that occur more than once, plus one row for NULL keys.

    Columns: ``key`` (smallest spelling of the group, NULL for the NULL row), ``rows``.
    """
    groups = df.groupBy(fold(key).alias("_key")).agg(
        F.min(key).alias(key), F.count(F.lit(1)).alias("rows")
    )
    return groups.where(F.col("_key").isNull() | (F.col("rows") > 1)).select(key, "rows")


def _stack(row: DataFrame, entries: list[Column]) -> DataFrame:
    """Turn one aggregated row into one row per check (entries are structs)."""
    return row.select(F.inline(F.array(*entries)))


def null_counts(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Rows with a NULL in each column: (table_name, column_name, null_rows), one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return _stack(
        counts,
        [
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col(c).cast("bigint").alias("null_rows"),
            )
            for c in columns
        ],
    )


def text_length(c) -> Column:
    """Length in characters, trailing spaces not counted."""
    return F.length(F.rtrim(F.col(c) if isinstance(c, str) else c))


def overlong_values(df: DataFrame, table_name: str, widths: dict[str, int]) -> DataFrame:
    """Per column: rows longer than the width and the longest length found, one pass."""
    aggs = []
    for c, w in widths.items():
        aggs.append(F.count_if(text_length(c) > w).alias(f"over_{c}"))
        aggs.append(F.max(text_length(c)).alias(f"max_{c}"))
    row = df.agg(*aggs)
    return _stack(
        row,
        [
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.lit(w).alias("width"),
                F.col(f"over_{c}").cast("bigint").alias("over_rows"),
                F.col(f"max_{c}").cast("int").alias("max_length"),
            )
            for c, w in widths.items()
        ],
    )


def unmatched_rows(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose key (folded) matches no parent key: a foreign-key check."""
    keys = parent.select(fold(parent_key).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.join(keys, fold(child[child_key]) == F.col("_parent_key"), "left_anti")


def dangling_keys(child: DataFrame, key: str, parent: DataFrame) -> DataFrame:
    """(check_name, violations): rows whose ``key`` is NULL or stands in no row of ``parent``.

    Rows are counted per key before they meet the parent, so a key shared by many rows costs one.
    """
    per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    lost = per_key.join(parent.select(key), key, "left_anti")
    return lost.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(f"{key}_in_dimension").alias("check_name"), "violations"
    )


def enforce(report: DataFrame, what: str) -> None:
    """Raise when any check of a (check_name, violations) report has violations.

    The report holds one row per check, so collecting it is bounded.
    """
    failed = [r for r in report.collect() if r["violations"]]
    if failed:
        detail = ", ".join(f"{r['check_name']}={r['violations']}" for r in failed)
        raise IntegrityError(f"{what}: checks failed ({detail}); nothing was written")
