"""Threshold-based document quality rules, compiled into a single projection of built-in expressions.

The rules follow Rae et al., "Scaling Language Models" (2021), appendix A. Each document is evaluated independently,
with no shuffle and no Python UDFs.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    ltrim,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from pairsync.functions.columns import any_of, bind, named_struct
from pairsync.llm.corpus import text_or_empty

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
NON_ALPHA_WORD_PATTERN = r"\s[^\s\p{L}]++(?!\S)"
TRAILING_ELLIPSIS_PATTERN = r"[.…](?<=\.\.\.|…)[^\S\n]*+(?:\n|\z)"
BULLETS = "-*•‣◦"

# Common function words by language.
STOP_WORDS = {
    "en": "a and are as at be by for from have in is it of on that the this to was with",
    "de": "auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "es": "al con de del el en es la las los no para por que se su un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
}


@dataclass(frozen=True)
class QualityRule:
    """A rule that fails if ``metric`` is outside the inclusive bounds. A ratio with a zero denominator always passes.

    If ``languages`` is set, the rule skips documents whose ``lang`` is non-null and not listed.
    """

    metric: str
    minimum: float | None = None
    maximum: float | None = None
    languages: tuple[str, ...] = ()


# Always applied, in addition to the rules passed by the caller.
BASE_RULES = (
    QualityRule("n_words", minimum=50),
    QualityRule("repeat_word_ratio", maximum=0.5),
)

DEFAULT_RULES = (
    QualityRule("mean_word_length", 3, 10, languages=tuple(STOP_WORDS)),
    QualityRule("stop_word_ratio", minimum=0.05, languages=tuple(STOP_WORDS)),
    QualityRule("symbol_ratio", maximum=0.1),
    QualityRule("letterless_word_ratio", maximum=0.3),
    QualityRule("capital_ratio", maximum=0.3),
    QualityRule("dup_line_ratio", maximum=0.5),
    QualityRule("bullet_line_ratio", maximum=0.9),
    QualityRule("ellipsis_line_ratio", maximum=0.3),
)


def assess_quality(
    documents: DataFrame, rules: Sequence[QualityRule] = DEFAULT_RULES
) -> DataFrame:
    """Return each document's ``doc_id``, text counts, ``failed_rules`` (metric names), ``base_failed`` and ``kept``.

    Null or empty text has no words and therefore fails. Long text is not truncated. Bounds are inclusive. If ``lang``
    is null or missing, every rule applies. Duplicate rows are evaluated separately, empty input returns no rows, and
    other columns are ignored.
    """
    return documents.select("doc_id", _build_assessment(documents, rules))


def filter_by_quality(
    documents: DataFrame, rules: Sequence[QualityRule] = DEFAULT_RULES
) -> DataFrame:
    """Return the input rows that pass ``assess_quality``, unchanged."""
    return (
        documents.select(struct("*").alias("row"), _build_assessment(documents, rules))
        .filter("kept")
        .select("row.*")
    )


def _build_assessment(documents: DataFrame, rules: Sequence[QualityRule]) -> Column:
    """Build all result columns in one expression so that a downstream filter does not tokenize the text again."""
    language = col("lang") if "lang" in documents.columns else lit(None)

    def evaluate_rules(counts: Column) -> Column:
        metrics = _compute_metrics(counts)
        rule_results = [
            (rule, _fails_rule(rule, metrics, language))
            for rule in (*BASE_RULES, *rules)
        ]
        failed_rules = array_compact(
            array(
                *(when(is_violated, rule.metric) for rule, is_violated in rule_results)
            )
        )
        return (
            counts.withField("failed_rules", failed_rules)
            .withField(
                "base_failed",
                any_of(
                    is_violated
                    for rule, is_violated in rule_results
                    if rule in BASE_RULES
                ),
            )
            .withField("kept", size(failed_rules) == 0)
        )

    return inline(
        transform(array(bind(text_or_empty(), _compute_text_counts)), evaluate_rules)
    )


def _fails_rule(
    rule: QualityRule, metrics: Mapping[str, Column], language: Column
) -> Column:
    if rule.metric not in metrics:
        raise ValueError(
            f"unknown metric {rule.metric!r}; choose from {', '.join(metrics)}"
        )
    is_violated = (metrics[rule.metric] < lit(rule.minimum)) | (
        metrics[rule.metric] > lit(rule.maximum)
    )
    if rule.languages:
        is_violated &= language.isNull() | language.isin(*rule.languages)
    return coalesce(is_violated, lit(False))


def _compute_metrics(counts: Column) -> dict[str, Column]:
    ratios = {
        "mean_word_length": ("word_chars", "n_words"),
        "symbol_ratio": ("n_symbols", "n_words"),
        "stop_word_ratio": ("n_stop_words", "n_words"),
        "letterless_word_ratio": ("n_letterless_words", "n_words"),
        "repeat_word_ratio": ("n_repeat_words", "n_words"),
        "capital_ratio": ("n_capitals", "word_chars"),
        "dup_line_ratio": ("n_dup_lines", "n_lines"),
        "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
        "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
    }
    lengths = {name: counts[name] for name in ("n_words", "word_chars", "n_lines")}
    return lengths | {
        name: try_divide(counts[numerator], counts[denominator])
        for name, (numerator, denominator) in ratios.items()
    }


def _compute_text_counts(text: Column) -> Column:
    stop_word_text = " ".join(STOP_WORDS.values())
    stop_words = sorted({*stop_word_text.split(), *stop_word_text.title().split()})

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": size(F.filter(words, lambda word: word.isin(stop_words))),
            "n_letterless_words": regexp_count(
                concat(lit(" "), text), lit(NON_ALPHA_WORD_PATTERN)
            ),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: F.left(ltrim(line), lit(1)).isin(*BULLETS))
            ),
            "n_ellipsis_lines": regexp_count(text, lit(TRAILING_ELLIPSIS_PATTERN)),
        }
        return named_struct(
            **{name: value.cast("long") for name, value in counts.items()}
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(
        all_words,
        lambda words: bind(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting makes duplicate trigrams adjacent. Integers sort faster than strings, so all trigrams are first sorted as a
    packed hash and start position, and only those with matching hashes are then sorted by their text.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    starts = sequence(lit(0), size(words) - 3)
    packed_hashes = transform(
        starts, lambda start: shiftleft(xxhash64(*get_trigram(start)), 32) + start
    )
    candidates = _find_duplicate_values(
        packed_hashes, lambda left, right: shiftright(left.bitwiseXOR(right), 32) == 0
    )
    starts = transform(
        candidates, lambda entry: entry.bitwiseAND(2**32 - 1).cast("int")
    )
    trigrams = transform(
        starts,
        lambda start: named_struct(
            words=concat_ws(" ", *get_trigram(start)), start=start
        ),
    )
    duplicates = _find_duplicate_values(
        trigrams, lambda left, right: left["words"] == right["words"]
    )
    covered_positions = flatten(
        transform(duplicates["start"], lambda start: array(start, start + 1, start + 2))
    )
    return when(size(words) > 3, size(array_distinct(covered_positions))).otherwise(0)


def _find_duplicate_values(
    values: Column, are_equal: Callable[[Column, Column], Column]
) -> Column:
    """Sort ``values`` and return those that match an adjacent element according to ``are_equal``."""
    return bind(
        sort_array(values),
        lambda sorted_values: F.filter(
            sorted_values,
            lambda value, i: are_equal(value, get(sorted_values, i - 1))
            | are_equal(value, get(sorted_values, i + 1)),
        ),
    )
