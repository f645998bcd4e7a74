"""From raw documents to a training mix: filter, deduplicate, decontaminate, redact and sample.

Each stage takes the Spark session, the previous stage's output and the input table directory. All but the last
preserve the input schema, including any extra columns. Every stage returns an empty DataFrame for empty input.
"""

import argparse
import json
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pairsync.llm.corpus import materialize_once
from pairsync.llm.decontamination import drop_contaminated
from pairsync.llm.jaccard_join import drop_near_duplicates
from pairsync.llm.mixing import (
    DEFAULT_MARGINS,
    Margin,
    sample_copy_counts,
    compute_sampling_rates,
    with_topic_and_length,
)
from pairsync.llm.quality import filter_by_quality
from pairsync.llm.queries import read_corpus_table
from pairsync.llm.secret_scan import redact_secrets
from pairsync.session import build_session
from pairsync.sources.scratch import scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    Long texts are evaluated without truncation, and duplicate rows get the same result.
    """
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster, and remove duplicate rows.

    Null IDs sort last. Long texts are compared without truncation, and all texts with no words are kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Texts with no words are kept.

    Long texts are scanned without truncation, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window=10
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets and their associated identifiers and endpoints with a placeholder.

    All rows are kept, including duplicates. Long texts are scanned without truncation; null or empty text is unchanged.
    """
    return redact_secrets(docs)


def mix(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    margins: Sequence[Margin] = DEFAULT_MARGINS,
) -> DataFrame:
    """Sample the training mix, adding ``topic``, ``n_tokens``, ``rate`` and the number of ``copies`` to train on.

    The first two are derived only if missing. A null source, language or topic forms its own group, and texts with no
    words are never sampled. Token counts are not capped, and duplicate rows get the same sampling result.
    """
    enriched_docs = with_topic_and_length(docs)
    return sample_copy_counts(
        enriched_docs, compute_sampling_rates(enriched_docs, margins), margins
    ).filter("copies > 0")


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact),
    ("source_mixing", mix),
]


def write_stages(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str,
    margins: Sequence[Margin] = DEFAULT_MARGINS,
) -> Iterator[tuple[str, str]]:
    """Run the stages on the ``documents`` table, yielding each stage's name and Parquet path as it completes.

    Stages already completed in ``output_dir`` are skipped, so a failed run resumes where it stopped. New input
    requires a new output directory.
    """
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        options = {"margins": margins} if stage is mix else {}
        path = materialize_once(
            docs,
            partial(stage, spark, sf_dir=sf_dir, **options),
            f"{output_dir}/{name}",
        )
        docs = spark.read.parquet(path)
        yield name, path


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline and return the final output. All stage outputs are retained until the application ends."""
    *_, (_, path) = write_stages(spark, sf_dir, scratch_path(spark))
    return spark.read.parquet(path)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and print one JSON line per stage with its document count and output path."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for the stages' results; name it again to resume",
    )
    parser.add_argument("--master", help="a Spark master, unless spark-submit sets one")
    parser.add_argument(
        "--weights",
        type=json.loads,
        default={},
        help='targets, as {"lang": {"en": 3, "de": 1}}',
    )
    args = parser.parse_args(argv)
    margins = [
        margin for margin in DEFAULT_MARGINS if margin.column not in args.weights
    ]
    margins += [Margin(column, weights) for column, weights in args.weights.items()]
    spark = build_session(args.master)
    for name, path in write_stages(spark, args.data, args.output, margins):
        print(
            json.dumps(
                {
                    "stage": name,
                    "documents": spark.read.parquet(path).count(),
                    "path": path,
                }
            ),
            flush=True,
        )


if __name__ == "__main__":
    main()
