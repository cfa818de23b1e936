"""Top-N, row numbering and exact percentiles without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from footfall.functions.sql import columns
from footfall.plans.lineage import materialise

# Values within about 0.4% of each other share a bucket, so bigints need at most 23,000 buckets.
_BUCKETS_PER_LOG_UNIT = 256


def get_top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows per group by the SQL ordering ``order_by``, ranked in ``place``.

    Spark limits each group to ``n`` rows per partition before the shuffle.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order_by}) AS place"
    return df.selectExpr("*", rank_expr).filter(f"place <= {n}")


def numbered(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``row_no``, a global 1-based row number ordered by ``order_by``.

    Each range partition numbers its own rows, offset by the row counts of the preceding
    partitions. The offsets take one row per partition, so they can be broadcast.
    """
    sorted_df = df.orderBy(*order_by).selectExpr(
        "*", "spark_partition_id() AS _range", "monotonically_increasing_id() AS _id"
    )
    materialised = materialise(sorted_df, "numbered")
    offsets = (
        materialised.groupBy("_range")
        .agg(*columns(size="count(*)", last_id="max(_id)"))
        .selectExpr("_range", "sum(size) OVER (ORDER BY _range) - last_id AS _shift")
    )
    with_offsets = materialised.join(broadcast(offsets), "_range")
    return with_offsets.selectExpr(*df.columns, "_id + _shift AS row_no")


def compute_exact_percentiles(
    counts: DataFrame, group_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles per group, as one ``p<n>`` column each.

    ``counts`` has one row per ``group_col`` and integer ``value``, both non-null, with the
    frequency in ``copies``. A log-scale histogram locates the bucket containing each target
    rank, and only the values in those buckets are sorted.
    """
    bucket_expr = (
        f"bigint(signum(value) * floor(log1p(abs(value)) * {_BUCKETS_PER_LOG_UNIT}))"
    )
    bucketed = counts.selectExpr("*", f"{bucket_expr} AS band")
    target_buckets = (
        bucketed.groupBy(group_col, "band")
        .agg(*columns(size="sum(copies)"))
        .selectExpr(
            "*",
            f"sum(size) OVER (PARTITION BY {group_col} ORDER BY band) - size AS below",
            f"sum(size) OVER (PARTITION BY {group_col}) AS total",
        )
        .selectExpr("*", f"explode(array({', '.join(map(str, percentiles))})) AS level")
        .selectExpr(
            group_col,
            "band",
            "size",
            "level",
            "(total * level + 99) div 100 - below AS rank",
        )
        .filter("rank BETWEEN 1 AND size")
    )
    percentile_aggs = {
        f"p{n}": f"min(if(level = {n} AND reached >= rank, value, NULL))"
        for n in percentiles
    }
    return (
        bucketed.join(target_buckets, [group_col, "band"])
        .selectExpr(
            "*",
            f"sum(copies) OVER (PARTITION BY {group_col}, level ORDER BY value) reached",
        )
        .groupBy(group_col)
        .agg(*columns(**percentile_aggs))
    )
