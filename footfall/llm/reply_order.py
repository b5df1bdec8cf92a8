"""Depth-first ordering of reply trees of any size and depth, using list ranking on their Euler tours."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.lookup import aggregate_for_skew_join
from footfall.operators.ordering import with_previous_row
from footfall.storage.scratch import create_scratch_dir, materialize_with_metrics

_BLOCK_BITS = 7


def depth_first_positions(replies: DataFrame) -> DataFrame:
    """Compute ``(thread, node, position, depth)`` from the ``(thread, node, parent)`` edges of trees rooted at node 0.

    The root has no row, and its position and depth are 0. Siblings are ordered by node number.

    An Euler tour enters and leaves every node once. Each step points to its predecessor, and each round of
    pointer jumping doubles the distance a pointer spans while summing the steps it skips. Jumping first runs
    within blocks of 128 steps, which resolves all small trees. Larger trees take log n joins on unique
    keys, so they are never collected into a single task.
    """
    siblings = with_previous_row(replies, ["thread", "parent"], ["node"], ["node"])
    # Step 2n enters node n and step 2n + 1 leaves it. The exit follows that of its last child, if it has any.
    steps = siblings.selectExpr(
        "thread",
        """stack(3,
            2 * node, coalesce(2 * previous.node + 1, 2 * parent),
            2 * node + 1, 2 * node,
            2 * parent + 1, 2 * node + 1
        ) AS (step, back)""",
    )
    tour = (
        steps.withColumn("block", F.shiftright("step", _BLOCK_BITS))
        .groupBy("thread", "block", "step")
        .agg(F.max("back").alias("back"))
        .selectExpr("*", "1 - step % 2 AS position", "1 - 2 * (step % 2) AS depth")
    )
    scratch_dir = create_scratch_dir(replies.sparkSession)
    unresolved_count = F.expr("count_if(back != 0)")
    tour, metrics = materialize_with_metrics(
        _jump_pointers_within_blocks(tour),
        f"{scratch_dir}/blocks",
        open=unresolved_count,
    )
    if metrics["open"]:
        unresolved_threads = aggregate_for_skew_join(tour.filter("back != 0"), "thread")
        resolved = tour.join(unresolved_threads, "thread", "left_anti")
        tour = tour.join(unresolved_threads, "thread", "left_semi")
        for iteration in count():
            tour, metrics = materialize_with_metrics(
                _jump_pointers(_jump_pointers(tour)),
                f"{scratch_dir}/{iteration}",
                open=unresolved_count,
            )
            if not metrics["open"]:
                break
        tour = tour.unionByName(resolved)
    return tour.filter("step % 2 = 0").selectExpr(
        "thread", "step DIV 2 AS node", "position", "depth"
    )


def _jump_pointers_within_blocks(tour: DataFrame) -> DataFrame:
    """Advance each pointer until it points outside its block. Steps in a block are numbered consecutively."""

    def jump(steps: Column, _: Column) -> Column:
        def advance_pointer(step: Column) -> Column:
            predecessor = F.get(
                steps, (step["back"] - steps[0]["step"]).try_cast("int")
            )
            sums = (
                (step[name] + predecessor[name]).alias(name)
                for name in ("position", "depth")
            )
            updated_step = F.struct(
                step["step"].alias("step"), predecessor["back"].alias("back"), *sums
            )
            return F.when(predecessor.isNull(), step).otherwise(updated_step)

        return F.transform(steps, advance_pointer)

    sorted_steps = F.sort_array(
        F.collect_list(F.struct("step", "back", "position", "depth"))
    )
    sorted_steps = sorted_steps.cast(
        "array<struct<step: long, back: long, position: long, depth: long>>"
    )
    rounds = F.sequence(F.lit(1), F.ceil(F.log2(F.size("steps") + 1)).cast("int"))
    blocks = tour.groupBy("thread", "block").agg(sorted_steps.alias("steps"))
    return blocks.select("thread", F.inline(F.aggregate(rounds, "steps", jump)))


def _jump_pointers(tour: DataFrame) -> DataFrame:
    predecessors = tour.selectExpr(
        "thread", "step AS back", "struct(back, position, depth) AS earlier"
    )
    return tour.join(predecessors.hint("merge"), ["thread", "back"], "left").selectExpr(
        "thread",
        "step",
        "coalesce(earlier.back, 0) AS back",
        "position + coalesce(earlier.position, 0) AS position",
        "depth + coalesce(earlier.depth, 0) AS depth",
    )
