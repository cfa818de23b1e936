"""Skew-aware running aggregates over each user's events.

A window partitioned by user sorts all of a user's rows in one task, and a shared guest account
can hold a third of a table. A :class:`Timeline` detects such skewed users in a sample and splits
their rows into consecutive blocks of about equal size. The window then runs per block, and each
result is merged with the aggregate of the preceding blocks. Every row is processed, so results
are exact regardless of the sampled split points. Without skewed users the plan is a single window.
The sample also estimates the table's size, which determines the number of tasks and blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass, replace
from typing import Literal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from footfall.functions.sql import columns
from footfall.plans.lineage import materialise
from footfall.plans.sizing import spread, estimate_num_tasks

EVENT_ORDER = ("ts", "seq")
ARRIVAL_ORDER = ("arrived_at", "seq")

# Sample one in every N rows. The session setting overrides the default.
SAMPLE_EVERY_SETTING = "spark.footfall.sampleEvery"
_SAMPLE_EVERY = 500
_BLOCKS_PER_PARTITION = 8
# In sampled rows: the minimum block size, the samples needed for an accurate split point, and
# the size at which a user is worth splitting regardless of their share of the table.
_MIN_BLOCK_SIZE = 10
_TARGET_SAMPLES_PER_BLOCK = 50
_LARGE_USER_THRESHOLD = 200

# SQL templates that merge a block's local running value with the aggregate of preceding blocks.
_MERGE_EXPRS = {
    "sum": "coalesce({carried}, 0) + {own}",
    "min": "least({carried}, {own})",
    "max": "greatest({carried}, {own})",
    "last": "coalesce({own}, {carried})",
}


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate of ``value``; ``backwards`` reverses the sort order.

    ``last`` is the nearest non-null value. On an empty frame, ``sum`` is 0 and the others are null.
    """

    function: Literal["sum", "min", "max", "last"]
    value: str
    _: KW_ONLY
    include_current: bool = True
    backwards: bool = False

    def over(self, partition: Sequence[str], order: Sequence[str]) -> str:
        """Return the aggregate as a SQL window expression."""
        direction = " DESC" if self.backwards else ""
        window = (
            f"OVER (PARTITION BY {', '.join(partition)} "
            f"ORDER BY {', '.join(column + direction for column in order)} "
            "ROWS BETWEEN UNBOUNDED PRECEDING AND "
            f"{'CURRENT ROW' if self.include_current else '1 PRECEDING'})"
        )
        if self.function == "sum":
            return f"coalesce(sum({self.value}) {window}, 0)"
        if self.function == "last":
            return f"last({self.value}, true) {window}"
        return f"{self.function}({self.value}) {window}"

    def total(self, sort_key: str) -> str:
        """Return a SQL expression that aggregates a whole group, independent of input order."""
        if self.function != "last":
            return f"{self.function}({self.value})"
        agg_function = "min_by" if self.backwards else "max_by"
        return f"{agg_function}({self.value}, if(({self.value}) IS NULL, NULL, {sort_key}))"


@dataclass(frozen=True)
class Timeline:
    """A per-user sort order, with the split points for skewed users.

    There are at most about eight blocks per shuffle partition, so ``busy_users``, ``cuts`` and
    the per-block totals are small enough to broadcast. ``tasks`` is the partition count for
    a large table; for a small table, Spark chooses it.
    """

    order: tuple[str, ...] = EVENT_ORDER
    busy_users: tuple[str, ...] = ()
    cuts: DataFrame | None = None
    most_cuts: int = 0
    tasks: int | None = None

    @classmethod
    def of(cls, rows: DataFrame, order: Sequence[str] = EVENT_ORDER) -> Timeline:
        """Plan the blocks for ``rows``. This eagerly scans ``user_id`` and the order columns."""
        spark = rows.sparkSession
        base_timeline = cls(tuple(order))
        sample_every = int(spark.conf.get(SAMPLE_EVERY_SETTING, str(_SAMPLE_EVERY)))
        sample_df = rows.sample(1 / sample_every, seed=0).selectExpr(
            "user_id", f"{base_timeline.position} position"
        )
        sample_df.persist()
        try:
            user_counts_df = sample_df.groupBy("user_id").agg(*columns(n="count(*)"))
            sample_size, max_user_rows = user_counts_df.selectExpr(
                "coalesce(sum(n), 0)", "coalesce(max(n), 0)"
            ).first()
            num_tasks = estimate_num_tasks(spark, sample_size * sample_every)
            split_points = _choose_split_points(
                sample_df, sample_size, max_user_rows, num_tasks
            )
        finally:
            sample_df.unpersist()
        if not split_points:
            return replace(base_timeline, tasks=num_tasks)
        skewed_users = tuple(split_points["user_id"].to_pylist())
        max_splits = pc.max(pc.list_value_length(split_points["_cuts"])).as_py()
        return cls(
            base_timeline.order,
            skewed_users,
            spark.createDataFrame(split_points),
            max_splits,
            num_tasks,
        )

    @property
    def position(self) -> str:
        """The row's sort key as a SQL struct expression."""
        return f"struct({', '.join(self.order)})"

    def running(
        self,
        rows: DataFrame,
        *,
        within: Sequence[str] = (),
        chained: bool = False,
        **aggregates: RunningAggregate,
    ) -> DataFrame:
        """Add one column per running aggregate, computed over each user's rows.

        ``within`` lists additional window partition columns. Chained calls share one shuffle.
        Set ``chained`` when another call follows: the per-block totals are then materialised
        eagerly, so that the next call does not recompute them.
        """
        group_keys = ["user_id", *within]
        if self.cuts is None:
            window_exprs = {
                name: agg.over(group_keys, self.order)
                for name, agg in aggregates.items()
            }
            return spread(rows, self.tasks, "user_id").select(
                "*", *columns(**window_exprs)
            )

        blocked_df = rows if "_block" in rows.columns else self._with_block(rows)
        block_keys = [*group_keys, "_block"]
        local_exprs, merged_exprs = {}, {}
        for name, agg in aggregates.items():
            local_exprs[f"_own_{name}"] = agg.over(block_keys, self.order)
            merged_exprs[name] = _MERGE_EXPRS[agg.function].format(
                carried=f"_carried_{name}", own=f"_own_{name}"
            )
        prefix_df = self._carried(blocked_df, group_keys, aggregates)
        if chained:
            prefix_df = materialise(prefix_df, "carried")
        join_condition = expr(
            " AND ".join(f"{key} <=> _of_{key}" for key in block_keys)
        )
        # Extra partition columns make the size of prefix_df unbounded, so Spark picks the join.
        return (
            spread(blocked_df, self.tasks, "user_id", "_block")
            .select("*", *columns(**local_exprs))
            .join(prefix_df if within else broadcast(prefix_df), join_condition, "left")
            .select(*blocked_df.columns, *columns(**merged_exprs))
        )

    def _with_block(self, rows: DataFrame) -> DataFrame:
        """Assign each row a block index by binary search over its user's split points."""
        blocked_df = rows.join(broadcast(self.cuts), "user_id", "left").withColumn(
            "_block", lit(0)
        )
        for power in reversed(range(self.most_cuts.bit_length())):
            probe = f"_block + {2**power}"
            is_after_split = f"try_element_at(_cuts, {probe}) < {self.position}"
            blocked_df = blocked_df.withColumn(
                "_block", expr(f"if({is_after_split}, {probe}, _block)")
            )
        return blocked_df.drop("_cuts")

    def _carried(
        self,
        blocked_df: DataFrame,
        group_keys: list[str],
        aggregates: dict[str, RunningAggregate],
    ) -> DataFrame:
        """For each block of a skewed user, compute the prefix aggregates over preceding blocks."""
        total_exprs, prefix_exprs = {}, {}
        for name, agg in aggregates.items():
            total_exprs[name] = agg.total(self.position)
            prefix_agg = replace(agg, value=name, include_current=False)
            prefix_exprs[f"_carried_{name}"] = prefix_agg.over(group_keys, ["_block"])
        join_keys = {f"_of_{key}": key for key in [*group_keys, "_block"]}
        return (
            blocked_df.filter(col("user_id").isin(*self.busy_users))
            .groupBy(*group_keys, "_block")
            .agg(*columns(**total_exprs))
            .select(*columns(**join_keys, **prefix_exprs))
        )


def _choose_split_points(
    sample_df: DataFrame, sample_size: int, max_user_rows: int, num_tasks: int | None
) -> pa.Table | None:
    """Return the sorted split points (``_cuts``) of each user who would cause a straggler task.

    The sample has ``sample_size`` rows, of which ``max_user_rows`` belong to its largest user.
    """
    spark = sample_df.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), num_tasks or 1
    )
    block_size = max(
        _MIN_BLOCK_SIZE, sample_size // (_BLOCKS_PER_PARTITION * num_partitions)
    )
    rows_per_core = sample_size / max(
        spark.sparkContext.defaultParallelism, _BLOCKS_PER_PARTITION
    )
    skew_threshold = max(
        2 * block_size, min(1.5 * rows_per_core, _LARGE_USER_THRESHOLD)
    )
    if max_user_rows < skew_threshold:
        return None

    # Downsample a large sample to bound the number of rows sorted here.
    stride = min(block_size, _TARGET_SAMPLES_PER_BLOCK)
    return (
        sample_df.sample(stride / block_size, seed=1)
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY user_id ORDER BY position) AS place",
            "count(*) OVER (PARTITION BY user_id) AS sampled",
        )
        .filter(
            f"sampled >= {int(skew_threshold * stride / block_size)} AND place % {stride} = 0"
        )
        .groupBy("user_id")
        .agg(*columns(_cuts="sort_array(collect_list(position))"))
        .toArrow()
    )
