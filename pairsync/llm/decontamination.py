"""Detect benchmark contamination in a training corpus using a positional index of the corpus.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A *window* is ``window`` consecutive
words of a benchmark item, or all its words if it has fewer. An item without words has no window. Items that share an
``item_id`` are treated as one item. Items with a null id are still matched, but are omitted from the item lists.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_set,
    floor,
    greatest,
    lit,
    octet_length,
    sort_array,
    when,
)

from pairsync.llm.corpus import (
    join_results,
    select_keyed_rows,
    store,
    materialize_result,
    text_or_empty,
)
from pairsync.llm.positional_index import (
    build_index,
    get_indexed_documents,
    search_windows,
)
from pairsync.operators.ordered import running_totals

WINDOW = 10
BLOCK_BYTES = 2**22

_DOCUMENT_KEYS = ["segment", "slot"]
# Per-item size overhead, in addition to the text.
_ITEM_BYTES = 64


def find_contaminated_passages(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the word spans that match an item's windows: ``doc_id``, ``item_id``, ``first_word``, ``last_word``.

    Each span is either an ``exact`` phrase match or a proximity match with up to ``slop`` extra words within a window.
    Duplicate documents each get their own spans, and an empty index or benchmark returns no rows.
    """
    matches = _search_in_blocks(index, benchmark, window, slop, block_bytes).join(
        get_indexed_documents(index), _DOCUMENT_KEYS
    )
    return matches.select("key.doc_id", "item_id", "first_word", "last_word", "exact")


def measure_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``items`` and ``near_items`` for each indexed document.

    ``n_hit`` counts the words covered by exact matches, ``items`` lists the items matched exactly, and ``near_items``
    lists those with only proximity matches. Null or empty texts have no words, and long texts are not truncated.
    Duplicate rows are preserved, an empty index returns no rows, an empty benchmark matches nothing, and other columns
    are ignored.
    """
    preceding_rows = (
        Window.partitionBy(*_DOCUMENT_KEYS)
        .orderBy("first_word")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_covered_word = F.max(when(col("exact"), col("last_word"))).over(preceding_rows)
    n_newly_covered = col("last_word") - greatest(
        col("first_word") - 1, last_covered_word
    )
    match_stats = (
        _search_in_blocks(index, benchmark, window, slop, block_bytes)
        .withColumn("fresh", when(col("exact"), greatest(n_newly_covered, lit(0))))
        .groupBy(*_DOCUMENT_KEYS)
        .agg(
            F.sum("fresh").alias("n_hit"),
            sort_array(collect_set(when(col("exact"), col("item_id")))).alias("items"),
            sort_array(collect_set("item_id")).alias("any_items"),
        )
    )
    document_stats = get_indexed_documents(index).join(
        match_stats, _DOCUMENT_KEYS, "left"
    )
    return document_stats.select(
        "key.doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("items", array()).alias("items"),
        coalesce(array_except("any_items", "items"), array()).alias("near_items"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = 0
) -> DataFrame:
    """Drop documents that match a benchmark window. Other rows, including null and empty texts, are kept unchanged."""

    def find_contaminated_keys(corpus: DataFrame) -> DataFrame:
        index = build_index(corpus)
        matches = _search_in_blocks(index, benchmark, window, slop, BLOCK_BYTES)
        return (
            get_indexed_documents(index)
            .join(matches, _DOCUMENT_KEYS, "left_semi")
            .select("key")
            .distinct()
        )

    return join_results(
        select_keyed_rows(documents),
        materialize_result(documents, find_contaminated_keys),
        "left_anti",
    ).select("row.*")


def _search_in_blocks(
    index: DataFrame, benchmark: DataFrame, window: int, slop: int, block_bytes: int
) -> DataFrame:
    """Search for one block of items at a time. A block exceeds ``block_bytes`` by at most one item."""
    if window < 1 or slop < 0:
        raise ValueError("a window has at least one word, and the slop is not negative")
    items = benchmark.select("item_id", text_or_empty()).distinct()
    items = running_totals(
        items.withColumn("size", octet_length("text") + _ITEM_BYTES),
        [],
        items.columns,
        "size",
    )
    items = store(
        items.select(
            "item_id", "text", floor(col("running_total") / block_bytes).alias("block")
        )
    )

    def search_block(block: int) -> DataFrame:
        block_items = items.filter(col("block") == block).toArrow()
        item_ids = index.sparkSession.createDataFrame(
            pa.table(
                {"item": np.arange(len(block_items)), "item_id": block_items["item_id"]}
            )
        )
        matches = search_windows(
            index, block_items["text"].combine_chunks(), window, slop
        )
        return store(matches.join(broadcast(item_ids), "item").drop("item"))

    last_block = items.agg(F.max("block")).first()[0] or 0
    return reduce(
        lambda acc, df: acc.union(df), map(search_block, range(last_block + 1))
    )
