"""Join helpers that keep fact rows where they are.

Fact tables are never broadcast. A dimension (census, aliases, allow-list) is broadcast only after
its rows and text have been checked against limits; above them the join falls back to a shuffle
join, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension that is shipped whole to every task. A census or alias table is far below it.
DIMENSION_ROW_LIMIT = 2_000_000
DIMENSION_TEXT_LIMIT = 200_000_000  # bytes of text


def bounded_broadcast(dim: DataFrame, max_rows: int = DIMENSION_ROW_LIMIT, max_text: int = DIMENSION_TEXT_LIMIT) -> DataFrame:
    """Mark ``dim`` for broadcast if it has at most ``max_rows`` rows and ``max_text`` bytes of text;
    otherwise leave it as is."""
    texts = [F.coalesce(F.octet_length(f"`{name}`"), F.lit(0)) for name, kind in dim.dtypes if kind == "string"]
    size = dim.agg(F.count(F.lit(1)).alias("rows"), F.sum(sum(texts, F.lit(0))).alias("text")).first()
    return F.broadcast(dim) if size.rows <= max_rows and (size.text or 0) <= max_text else dim


def by_shuffle(df: DataFrame) -> DataFrame:
    """``df`` for a join that shuffles both sides by key, so that nothing of it passes the driver.

    Spark judges a written table by its file size and would broadcast one that is far larger in
    memory. Steps that join again and again would fill the driver with such copies.
    """
    return df.hint("merge")


def attach_constants(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate (medians, bounds) to every row.

    The aggregate has exactly one row by construction, so broadcasting it is always bounded.
    """
    return df.crossJoin(F.broadcast(one_row))


def broadcast_summary(summary: DataFrame, max_rows: int = DIMENSION_ROW_LIMIT) -> DataFrame:
    """Prepare a per-key summary (derived from fact rows) for joining back onto those rows.

    The summary is checkpointed to the shared folder, which cuts its lineage so it is computed
    once, and then counted. Within ``max_rows`` it is broadcast and the fact rows stay where they
    are; above it the join shuffles on the full key, and adaptive execution splits skewed keys.
    """
    from episcope.sources.storage import shared_dir

    shared_dir(summary.sparkSession)
    saved = summary.checkpoint(eager=True)
    return bounded_broadcast(saved, max_rows)
