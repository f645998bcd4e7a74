"""Drain the queue in parallel, with the same result as running its processes sequentially.

A refresh never changes which matches a process requests, and never reads another match. Running the processes in
order is therefore equivalent to replaying each match's steps in order, which can be parallelised across matches.

To mitigate skew, a match requested by many processes is spread across tasks by splitting its steps into runs of
bounded length. All runs are replayed in parallel, each from the last computed end state of the preceding runs. Runs
that started from a stale state are replayed again. The first run is correct immediately and each iteration
finalises at least one more, but because refreshes overwrite values, two or three iterations are usually enough to
converge.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_sort,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    expr,
    inline,
    lead,
    lit,
    map_from_entries,
    min_by,
    struct,
    when,
)

from pairsync.functions.columns import bind, merge_maps, named_struct
from pairsync.operators.joins import broadcast_if_small, lookup
from pairsync.operators.ordered import row_numbers
from pairsync.refresh import rules
from pairsync.refresh.requests import REQUEST_ORDER
from pairsync.sources.scratch import materialize

STEPS_PER_RUN = 1_000

_RUN_KEY = ["match_id", "run"]
_CELL_MAP_TYPE = "map<string,string>"


def replay_in_claim_order(
    steps: DataFrame, steps_per_run: int = STEPS_PER_RUN
) -> DataFrame:
    """Return ``steps`` with ``stored`` updated to include the writes of processes claimed earlier."""
    runs = _replay_runs(
        _group_into_runs(steps, steps_per_run).withColumn("start", col("stored"))
    )
    unsplit_runs = runs.filter("NOT is_cut")
    runs = runs.filter("is_cut")
    while (
        not runs.isEmpty()
        and not (corrections := materialize(_correct_start_states(runs))).isEmpty()
    ):
        corrected_runs = _replay_runs(runs.drop("start").join(corrections, _RUN_KEY))
        runs = materialize(
            runs.join(corrections, _RUN_KEY, "left_anti").unionByName(corrected_runs)
        )
    replayed = unsplit_runs.unionByName(runs).select(
        "match_id", "start", inline(arrays_zip("steps", "changed_before"))
    )
    updated_steps = replayed.select(
        "match_id", "steps.*", merge_maps("start", "changed_before").alias("stored")
    )
    return updated_steps.select(steps.columns)


def _group_into_runs(steps: DataFrame, steps_per_run: int) -> DataFrame:
    """Return one row per run with its ``steps`` sorted. Only matches split into multiple runs need row numbering."""
    step_counts = steps.groupBy("match_id").count()
    skewed_keys = broadcast_if_small(
        step_counts.filter(col("count") > steps_per_run).select("match_id")
    )
    assigned_steps = steps.withColumns(
        {"run": lit(1).cast("long"), "is_cut": lit(False)}
    )
    if not skewed_keys.isEmpty():
        unskewed, skewed = (
            lookup(assigned_steps, skewed_keys, ["match_id"], how, nulls_equal=True)
            for how in ("left_anti", "left_semi")
        )
        run_columns = {
            "run": ceil(col("row_number") / steps_per_run),
            "is_cut": lit(True),
        }
        assigned_steps = unskewed.union(
            row_numbers(skewed, ["match_id"], REQUEST_ORDER)
            .withColumns(run_columns)
            .select(unskewed.columns)
        )
    sort_key = struct(*REQUEST_ORDER)
    step_columns = [
        name for name in steps.columns if name not in ("match_id", "stored")
    ]
    sorted_steps = array_sort(
        collect_list(struct(sort_key.alias("turn"), *step_columns)),
        lambda left, right: (left["turn"] > right["turn"]).cast("int")
        - (left["turn"] < right["turn"]).cast("int"),
    )
    return assigned_steps.groupBy(*_RUN_KEY, "is_cut").agg(
        sorted_steps.alias("steps"), min_by("stored", sort_key).alias("stored")
    )


def _replay_runs(runs: DataFrame) -> DataFrame:
    """Apply each run's steps to its ``start`` state.

    Adds the cumulative changes before each step (``changed_before``) and at the end of the replay (``changed``).
    """
    replayed = runs.withColumn("_end", _replayed_run())
    return materialize(
        replayed.select(*_RUN_KEY, "steps", "stored", "is_cut", "start", "_end.*")
    )


@cache
def _replayed_run() -> Column:
    """Build the aggregate expression that replays one run.

    Cached because it is slow to build and identical for every iteration and batch.

    If a match has only one run, its last step is skipped because no later step reads its changes. Most matches have
    only that one step.
    """

    def apply_step(acc: Column, step_row: Column) -> Column:
        step_updates = bind(
            merge_maps("start", acc["changed"]),
            lambda stored: rules.effect(stored, step_row["step"]),
        )
        changed = coalesce(
            bind(step_updates, lambda updates: merge_maps(acc["changed"], updates)),
            acc["changed"],
        )
        return named_struct(
            changed=changed,
            changed_before=array_append(acc["changed_before"], acc["changed"]),
        )

    def finish(acc: Column) -> Column:
        changed_before = array_append(acc["changed_before"], acc["changed"])
        return when(col("is_cut"), acc).otherwise(
            named_struct(changed=acc["changed"], changed_before=changed_before)
        )

    initial_value = named_struct(
        changed=create_map().cast(_CELL_MAP_TYPE),
        changed_before=array().cast(f"array<{_CELL_MAP_TYPE}>"),
    )
    return aggregate(
        expr("IF(is_cut, steps, slice(steps, 1, size(steps) - 1))"),
        initial_value,
        apply_step,
        finish,
    )


def _correct_start_states(runs: DataFrame) -> DataFrame:
    """Return the corrected ``start`` for each run that did not start from the end state of the preceding runs.

    Each changed value is forward-filled into later runs, up to and including the next run that changes it.
    """
    last_run = F.max("run").over(Window.partitionBy("match_id"))
    next_change = lead("run").over(Window.partitionBy("match_id", "key").orderBy("run"))
    inherited = (
        runs.withColumn("last_run", last_run)
        .select(*_RUN_KEY, "last_run", explode("changed"))
        .withColumn("until", coalesce(next_change, "last_run"))
        .filter("run < until")
        .selectExpr(
            "match_id",
            "explode(sequence(run + 1, until)) AS run",
            "(key, value) AS cell",
        )
        .groupBy(_RUN_KEY)
        .agg(map_from_entries(collect_list("cell")).alias("inherited"))
    )
    expected_start = coalesce(merge_maps("stored", "inherited"), "stored")
    start_states = runs.join(inherited, _RUN_KEY, "left").select(
        *_RUN_KEY, col("start").alias("used"), expected_start.alias("start")
    )
    return start_states.filter(
        "array_sort(map_entries(used)) <> array_sort(map_entries(start))"
    ).drop("used")
