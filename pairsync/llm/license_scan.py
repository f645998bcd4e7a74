"""License detection as an exact set-similarity join of text blocks and templates, using only built-in expressions.

Text is split into blocks at paragraph breaks and at lines that end a sentence, so wrapped and commented notices stay
intact. A block's tokens are its word bigrams. A block matches a template if it contains at least a given fraction of
the template's tokens. The filters are from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008), adapted for containment. With tokens sorted by ascending corpus frequency and a minimum overlap of ``needed``
tokens:

- prefix: the first shared token is among the template's first ``size - needed + 1`` tokens;
- length: the block has at least ``needed`` tokens;
- position: at least ``needed`` of the block's tokens occur at or after the first shared token.
"""

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    get,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from pairsync.functions.columns import all_of, literal_struct_array, named_struct
from pairsync.llm.corpus import select_keyed_texts, split_lowercase_words, store
from pairsync.llm.license_templates import BASE_PHRASES, LICENSE_TEMPLATES
from pairsync.operators.joins import lookup

DEFAULT_THRESHOLD = 0.8
MAX_BROADCAST_TEMPLATE_CHARS = 2**20

BLOCK_BREAK_PATTERN = r"[.!?][ \t\r]*+\n|\n[^\p{L}\p{N}\n]*+\n"

Templates = Mapping[str, Sequence[str]]


def scan_licenses(
    documents: DataFrame,
    templates: Templates = LICENSE_TEMPLATES,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Scan each document for license notices and return ``doc_id``, ``n_words``, ``phrases`` and ``matches``.

    ``phrases`` lists the starting ``word`` index (0-based) and ``label`` of each base phrase occurrence. ``matches``
    lists the ``block`` index (0-based), ``label`` and ``containment`` of each block-template pair that meets the
    threshold. A block may match several templates, and templates with fewer than two words never match.

    Null or empty texts return zero words and empty lists, and long texts are not truncated. Duplicate rows each get a
    result, empty input returns no rows, and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = select_keyed_texts(documents)
    words = texts.select("key", split_lowercase_words(col("text")).alias("words"))
    phrase_matches = words.select(
        "key",
        size("words").cast("long").alias("n_words"),
        _find_base_phrases(col("words")).alias("phrases"),
    )
    match = struct("block", "label", "containment")
    block_matches = (
        _find_matching_blocks(texts, templates, threshold)
        .groupBy("key")
        .agg(collect_list(match).alias("matches"))
    )
    return lookup(phrase_matches, block_matches, ["key"]).select(
        "key.doc_id",
        "n_words",
        "phrases",
        sort_array(coalesce("matches", array())).alias("matches"),
    )


def _find_base_phrases(words: Column) -> Column:
    def find_occurrences(phrase: list[str], label: str) -> Column:
        starts = F.filter(
            sequence(lit(0), size(words) - 1),
            lambda start: all_of(
                get(words, start + offset) == word for offset, word in enumerate(phrase)
            ),
        )
        occurrences = transform(
            starts,
            lambda start: named_struct(word=start.cast("long"), label=lit(label)),
        )
        return when(array_contains(words, max(phrase, key=len)), occurrences).otherwise(
            array()
        )

    return sort_array(
        concat(
            *(
                find_occurrences(phrase.split(), label)
                for phrase, label in BASE_PHRASES.items()
            )
        )
    )


def _extract_bigrams(df: DataFrame, *keys: str) -> DataFrame:
    words = df.select(*keys, split_lowercase_words(col("text")).alias("words"))
    # Use an outer explode; otherwise Spark would split each text a second time to check for an empty array.
    exploded = words.select(
        *keys, "words", posexplode_outer("words").alias("at", "word")
    )
    return exploded.filter("at > 0").select(
        *keys, expr("concat(words[at - 1], ' ', word) AS token")
    )


def _find_matching_blocks(
    texts: DataFrame, templates: Templates, threshold: float
) -> DataFrame:
    template_rows = [
        {"label": label, "text": text}
        for label, notices in templates.items()
        for text in notices
    ]
    can_broadcast = (
        sum(len(template["text"]) for template in template_rows)
        <= MAX_BROADCAST_TEMPLATE_CHARS
    )
    maybe_broadcast: Callable[[DataFrame], DataFrame] = (
        broadcast if can_broadcast else lambda df: df
    )
    indexed_templates = [
        template | {"template": template_id}
        for template_id, template in enumerate(template_rows)
    ]
    templates_df = texts.sparkSession.range(1, numPartitions=1)
    templates_df = templates_df.select(
        inline(
            literal_struct_array(
                indexed_templates, "template: int, label: string, text: string"
            )
        )
    )
    template_tokens = _extract_bigrams(templates_df, "template", "label")

    # Tokens that appear in no template cannot contribute to an overlap, so drop them while scanning the texts.
    blocks = texts.select(
        "key", posexplode(split("text", BLOCK_BREAK_PATTERN)).alias("block", "text")
    )
    block_tokens = store(
        _extract_bigrams(blocks, "key", "block").join(
            maybe_broadcast(template_tokens), "token", "left_semi"
        )
    )

    # One row per distinct template token, regardless of corpus size.
    frequencies = (
        block_tokens.select("token")
        .union(template_tokens.select("token"))
        .groupBy("token")
        .count()
    )
    ranks = store(
        frequencies.select(
            "token", row_number().over(Window.orderBy("count", "token")).alias("rank")
        )
    )

    def collect_sorted_ranks(
        tokens: DataFrame, output_col: str, *keys: str
    ) -> DataFrame:
        return (
            tokens.join(maybe_broadcast(ranks), "token")
            .groupBy(*keys)
            .agg(sort_array(collect_set("rank")).alias(output_col))
        )

    required_overlap = ceil(size("wanted") * Decimal(str(threshold))).cast("int")
    template_sets = store(
        collect_sorted_ranks(template_tokens, "wanted", "template", "label").withColumn(
            "needed", required_overlap
        )
    )
    prefixes = template_sets.selectExpr(
        "template",
        "needed",
        "explode(slice(wanted, 1, size(wanted) - needed + 1)) AS rank",
    )
    min_required_overlap = template_sets.agg(F.min("needed")).first()[0]
    return (
        collect_sorted_ranks(block_tokens, "held", "key", "block")
        .filter(size("held") >= lit(min_required_overlap))
        .select("*", posexplode("held").alias("position", "rank"))
        .join(maybe_broadcast(prefixes), "rank")
        .filter("size(held) - position >= needed")
        .join(maybe_broadcast(template_sets.drop("needed")), "template")
        .withColumn("common", array_intersect("wanted", "held"))
        .filter("rank = get(common, 0) AND size(common) >= needed")
        .select(
            "key", "block", "label", expr("size(common) / size(wanted) AS containment")
        )
    )
