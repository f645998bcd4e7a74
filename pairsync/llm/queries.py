"""Queries that run each operator on a full table from a data directory and return a flat report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
    sort_array,
    substring_index,
    when,
)

from pairsync.functions.columns import literal_string_array
from pairsync.llm.bpe import encode_documents
from pairsync.llm.clustering import cluster_vectors, with_inertia
from pairsync.llm.corpus import store, get_column_type
from pairsync.llm.decontamination import measure_contamination
from pairsync.llm.importance import HashedNgramFeatures, resample
from pairsync.llm.jaccard_join import cluster_near_duplicates
from pairsync.llm.language_id import identify_languages, train_language_model
from pairsync.llm.license_scan import scan_licenses
from pairsync.llm.mixing import (
    sample_copy_counts,
    compute_sampling_rates,
    with_topic_and_length,
)
from pairsync.llm.positional_index import build_index
from pairsync.llm.quality import assess_quality
from pairsync.llm.substring_dedup import remove_repeated_substrings
from pairsync.llm.token_counts import count_tokens, read_piece_scores
from pairsync.llm.vocabularies import ByteLevelBpe
from pairsync.llm.warc import PAGE_ID_FIELD, read_warc, resolve_revisits, write_warc
from pairsync.sources.scratch import scratch_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _count(values: Column | str) -> Column:
    return size(values).cast("long")


def _format_distinct_values(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values.cast("array<string>"))), ",")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark windows and its exact and near-match item counts."""
    index = build_index(read_corpus_table(spark, data_dir))
    return measure_contamination(
        index, read_corpus_table(spark, data_dir, "benchmark"), window=10, slop=2
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("items").alias("n_items"),
        sha2(_format_distinct_values(col("items")), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        _count("near_items").alias("n_near_items"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic counts, whether it passes the default quality rules, and which rules it fails."""
    return assess_quality(read_corpus_table(spark, data_dir)).select(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split(),
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents, selected by ID hash, are held out from training."""
    documents = read_corpus_table(spark, data_dir).select("doc_id", "text", "lang")
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions_df = identify_languages(
        documents, train_language_model(documents.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back and report each page's record metadata."""
    pages_df = read_corpus_table(spark, data_dir, "pages")
    warc_dir = scratch_path(spark)
    write_warc(pages_df, warc_dir, min_revisit_bytes=0)

    def extract_page_id(fields_column: str) -> Column:
        return col(fields_column)[PAGE_ID_FIELD.lower()].cast(
            get_column_type(pages_df, "page_id")
        )

    return resolve_revisits(read_warc(spark, warc_dir, keep_payload=False)).select(
        extract_page_id("fields").alias("page_id"),
        coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        col("fields")["warc-type"].alias("record_type"),
        extract_page_id("original.fields").alias("refers_to"),
        "error",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license labels. ``score`` is the highest containment, or 1 if a base phrase matches."""
    best_score = when(size("phrases") > 0, 1.0).otherwise(
        array_max("matches.containment")
    )
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _count("phrases").alias("n_base"),
        array_min("phrases.word").alias("first_word"),
        array_max("phrases.word").alias("last_word"),
        _format_distinct_values(col("phrases.label")).alias("base_labels"),
        _format_distinct_values(concat("phrases.label", "matches.label")).alias(
            "labels"
        ),
        coalesce(best_score, lit(0.0)).alias("score"),
    )


def repeated_substring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all repeated substrings of at least 400 bytes.

    ``n_repeated`` counts the bytes in repeated substrings of at least 200 bytes (roughly 50 short words).
    """
    repeated_bytes = aggregate(
        "repeats",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir), min_length=400, report_length=200
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        _count("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        repeated_bytes.alias("n_repeated"),
    )


def mixture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampling rate and copy count in a mixture with half the tokens and flatter marginals."""
    features_df = with_topic_and_length(read_corpus_table(spark, data_dir))
    features_df = store(
        features_df.select("doc_id", "source", "lang", "topic", "n_tokens")
    )
    return sample_copy_counts(features_df, compute_sampling_rates(features_df))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster, using three-word shingles and a Jaccard threshold of 0.9."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir), width=3, threshold=0.9
    )


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using the default vocabulary."""
    return count_tokens(read_corpus_table(spark, data_dir), read_piece_scores())


def cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each valid vector's cluster (k=40, five iterations), the inertia values and a digest of its centroid."""
    clustering = cluster_vectors(
        read_corpus_table(spark, data_dir, "embeddings"),
        k=40,
        dimensions=64,
        rounds=5,
        seed=2,
    )
    centroids = literal_string_array(
        ",".join(map(str, centroid)) for centroid in clustering.centroids
    )
    return with_inertia(clustering.assignments).withColumn(
        "centroid_sha256", sha2(get(centroids, "cluster"), 256)
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the default byte-level BPE vocabulary and report digests of both results."""
    return encode_documents(
        read_corpus_table(spark, data_dir), ByteLevelBpe.read(), and_decode=True
    ).select(
        "doc_id",
        _count("ids").alias("n_tokens"),
        sha2("packed", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def resampling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's similarity to the benchmark, and its rank if it is selected for the 25% sample."""
    documents, target_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    resampled_df = resample(
        documents,
        target_df,
        percent=25,
        min_words=20,
        seed=7,
        features=HashedNgramFeatures(10_000, max_words=2),
    )
    return resampled_df.drop("n_words")
