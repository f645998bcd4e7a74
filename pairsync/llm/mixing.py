"""Resample a corpus to a target mixture with iterative proportional fitting, using only built-in expressions.

Targets are specified per *margin*, such as source, language or topic, rather than per combination. Documents are
aggregated into one cell per combination, and the cells' token weights are raked: scaled to match each margin in turn
until they converge (Deming and Stephan, 1940). Of all mixtures with those margins, this gives the one closest to the
original corpus. A cell's sampling rate is its weight divided by its token count.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    floor,
    lit,
    map_from_entries,
    shiftrightunsigned,
    size,
    struct,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from pairsync.functions.columns import all_of, literal_struct_array
from pairsync.llm.corpus import (
    join_results,
    select_keyed_rows,
    split_lowercase_words,
    store,
    text_or_empty,
)
from pairsync.llm.topics import N_TOPICS, assign_topics
from pairsync.operators.joins import lookup

log = logging.getLogger(__name__)


class RakingConvergenceError(RuntimeError):
    """Raised when the weights do not converge within the maximum number of sweeps and so are not a valid fit."""


@dataclass(frozen=True)
class Margin:
    """Target token distribution over the values of ``column``.

    Shares are proportional to ``weights``, and unlisted values get a share of 0. Without weights, shares are
    proportional to each value's token count raised to ``exponent``: 1 preserves the distribution and 0 makes it
    uniform. Values are compared as strings, with null treated as ''.
    """

    column: str
    weights: Mapping[str, float] | None = None
    exponent: float = 1.0


DEFAULT_MARGINS = (
    Margin("source", exponent=0.5),
    Margin("lang", exponent=0.7),
    Margin("topic", exponent=0.8),
)


def with_topic_and_length(documents: DataFrame, n_topics: int = N_TOPICS) -> DataFrame:
    """Add ``topic`` and ``n_tokens`` columns if they are missing.

    Topics come from ``assign_topics``, and ``n_tokens`` is the word count. Existing columns are left unchanged, except
    that a non-numeric ``n_tokens`` is replaced.
    """
    has_length = "n_tokens" in documents.columns and isinstance(
        documents.schema["n_tokens"].dataType, NumericType
    )
    if "topic" in documents.columns:
        n_words = size(split_lowercase_words(text_or_empty())).cast("long")
        return documents if has_length else documents.withColumn("n_tokens", n_words)
    doc_topics = store(assign_topics(documents, n_topics)).withColumnRenamed(
        "n_words", "n_tokens"
    )
    return _unpack_row_with_columns(
        join_results(select_keyed_rows(documents), doc_topics),
        "topic",
        *([] if has_length else ["n_tokens"]),
    )


def compute_sampling_rates(
    documents: DataFrame,
    margins: Sequence[Margin] = DEFAULT_MARGINS,
    budget_share: float = 0.5,
    tolerance: float = 1e-4,
    max_sweeps: int = 1000,
) -> DataFrame:
    """Return one row per ``cell`` (an array of margin values) with its total ``tokens`` and sampling ``rate``.

    The token budget is ``budget_share`` times the corpus's total ``n_tokens``. Cells with no tokens or zero weight are
    excluded. Fitting stops when a sweep changes the weights by less than ``tolerance`` times the budget, and raises
    ``RakingConvergenceError`` if that does not happen within ``max_sweeps``. If the margins conflict, the last one is
    satisfied and a warning reports the residual error. Rows are not deduplicated, and empty input returns no cells.
    """
    by_cell = documents.filter("n_tokens > 0").groupBy(_cell_key(margins))
    cells = store(by_cell.agg(F.sum("n_tokens").alias("tokens")))
    budget = budget_share * (_compute_sum(cells, col("tokens")) or 0)
    weight_filters = (
        _configured_weight(margin, col("cell")[i]) > 0
        for i, margin in enumerate(margins)
        if margin.weights
    )
    cells = cells.filter(all_of(weight_filters)).withColumn(
        "weight", col("tokens") * float(budget_share)
    )
    if budget:
        cells = _fit_weights(
            _with_targets(cells, margins, budget),
            len(margins),
            tolerance * budget,
            max_sweeps,
        )
    return cells.select("cell", "tokens", expr("weight / tokens AS rate"))


def sample_copy_counts(
    documents: DataFrame,
    rates: DataFrame,
    margins: Sequence[Margin] = DEFAULT_MARGINS,
    seed: int = 0,
) -> DataFrame:
    """Return all rows with their cell's ``rate`` from ``compute_sampling_rates`` and a sampled number of ``copies``.

    The integer part of the rate gives guaranteed copies, and the fractional part is the probability of one more.
    Sampling uses a hash of ``doc_id``, the cell, ``n_tokens`` and the seed, so it is deterministic across runs and
    duplicate rows. Rows without tokens get rate 0. Existing ``rate`` and ``copies`` columns are overwritten. Empty
    input has no cells and returns no rows.
    """
    uniform_draw = (
        shiftrightunsigned(
            xxhash64(lit(seed), "doc_id", _cell_key(margins), "n_tokens"), 11
        )
        / 2**53
    )
    keyed_rows = documents.select(
        struct("*").alias("row"), _cell_key(margins), uniform_draw.alias("chance")
    )
    rate = coalesce(when(col("row.n_tokens") > 0, col("rate")), lit(0.0))
    with_rates = lookup(keyed_rows, rates.select("cell", "rate"), ["cell"]).withColumn(
        "rate", rate
    )
    return _unpack_row_with_columns(
        with_rates.withColumn("copies", floor(col("rate") + col("chance"))),
        "rate",
        "copies",
    )


def _unpack_row_with_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Expand the ``row`` struct into top-level columns, adding or overwriting fields with the given columns."""
    row = col("row")
    for name in column_names:
        row = row.withField(name, col(name))
    return df.select(row.alias("row")).select("row.*")


def _cell_key(margins: Sequence[Margin]) -> Column:
    return array(
        *(coalesce(col(margin.column).cast("string"), lit("")) for margin in margins)
    ).alias("cell")


def _compute_sum(df: DataFrame, value: Column) -> float | None:
    return df.agg(F.sum(value)).first()[0]


def _configured_weight(margin: Margin, level: Column) -> Column:
    entries = (
        {"level": name, "weight": weight} for name, weight in margin.weights.items()
    )
    return try_element_at(
        map_from_entries(
            literal_struct_array(entries, "level: string, weight: double")
        ),
        level,
    )


def _with_targets(
    cells: DataFrame, margins: Sequence[Margin], budget: float
) -> DataFrame:
    """Add ``targets``: for each margin, the target token total across all cells that share this cell's value."""
    with_shares, targets = cells, []
    for i, margin in enumerate(margins):
        level, share_col = col("cell")[i], f"share_{i}"
        share = (
            _configured_weight(margin, col("level"))
            if margin.weights
            else F.pow("sum", lit(margin.exponent))
        )
        level_totals = cells.groupBy(level.alias("level")).agg(
            F.sum("tokens").alias("sum")
        )
        shares = level_totals.select("level", share.alias(share_col))
        with_shares = lookup(with_shares, shares, {"level": level})
        targets.append(
            budget * col(share_col) / lit(_compute_sum(shares, col(share_col)))
        )
    return store(with_shares.select(*cells.columns, array(*targets).alias("targets")))


def _fit_weights(
    cells: DataFrame, n_margins: int, abs_tolerance: float, max_sweeps: int
) -> DataFrame:
    """Scale ``weight`` to each margin in turn until convergence. Cells stay distributed, so any number is supported."""
    residual = 0.0
    for _ in range(max_sweeps):
        cells = cells.withColumns({"before": col("weight"), "strain": lit(0.0)})
        for i in range(n_margins):
            level = col("cell")[i]
            factors = cells.groupBy(level.alias("level")).agg(
                expr(f"max(targets[{i}]) / sum(weight) AS factor")
            )
            updates = {
                "weight": expr("weight * factor"),
                "strain": expr("strain + weight * abs(factor - 1)"),
            }
            cells = store(
                lookup(cells, factors, {"level": level})
                .withColumns(updates)
                .drop("factor")
            )
        weight_delta, residual = (
            value or 0
            for value in cells.selectExpr(
                "sum(abs(weight - before))", "sum(strain)"
            ).first()
        )
        if weight_delta <= abs_tolerance:
            break
    else:
        raise RakingConvergenceError(
            f"raking has not settled after {max_sweeps} sweeps: the last shifted {residual:.0f} tokens"
        )
    if residual > n_margins**2 * abs_tolerance:
        log.warning(
            "The margins cannot all be met: a sweep still shifts %.0f tokens back and forth.",
            residual,
        )
    else:
        log.info("The margins are met to within %.0f tokens.", residual)
    return cells
