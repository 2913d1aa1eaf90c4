"""Readers of the corpus tables and small helpers that the operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under the folder ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def let(value: str, name: str, body: str) -> str:
    """SQL for ``body`` with ``name`` bound to ``value``, computed once a row.

    A column that a lambda refers to is computed anew for each element; a
    lambda variable is not.
    """
    return f"transform(array({value}), {name} -> {body})[0]"
