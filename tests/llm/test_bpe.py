"""Test BPE encoding (word table lookup) and decoding (token piece lookup) against the ``tokenizers`` library."""

import json
import random
import struct
from hashlib import sha256

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from pairsync.llm import bpe
from pairsync.llm.bpe import decode_documents, encode_documents, split_into_words
from pairsync.llm.queries import bpe_round_trip
from pairsync.llm.vocabularies import (
    DEFAULT_BPE_FILE,
    ByteLevelBpe,
    resolve_vocabulary_path,
)
from tests.llm.support import (
    assert_same_rows,
    create_df,
    edge_case_documents,
    read_sample_rows,
    write_corpus,
)

# Synthetic fragments that exercise the pre-tokenizer's split rules at their boundaries.
TEXT_FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|endoftext",
        "|>",
        "'s",
        "'S",
        "'ll",
        "'",
        "''",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x1c",
    ),
    *(
        "\x85",
        "\xa0",
        "\N{LINE SEPARATOR}",
        "\N{MONGOLIAN VOWEL SEPARATOR}",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        "\0",
    ),
    *(
        "a",
        "The",
        "é",
        "e\N{COMBINING ACUTE ACCENT}",
        "日本",
        "😀",
        "12",
        "½",
        "٣",
        "?!",
        "_",
    ),
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_vocabulary_path(None, DEFAULT_BPE_FILE))


@pytest.fixture(scope="module")
def tokenizer():
    return ByteLevelBpe.read()


def reference_report(reference_tokenizer, rows):
    for doc_id, text, *_ in rows:
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = reference_tokenizer.decode(ids, skip_special_tokens=False)
        yield doc_id, len(ids), sha256(packed).hexdigest(), sha256(
            decoded.encode()
        ).hexdigest()


def random_texts(count, fragments=TEXT_FRAGMENTS):
    rng = random.Random(count)
    return [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(12))))
        for doc_id in range(count)
    ]


def test_sample_round_trip_matches_reference(spark, samples, library):
    assert_same_rows(
        bpe_round_trip(spark, f"{samples}/sf0.001"),
        reference_report(library, read_sample_rows(samples)),
    )


@pytest.mark.parametrize(
    "rows",
    [
        [
            *edge_case_documents(),
            *random_texts(900),
            (1, "z" * 300_000),
            (2, " " * 50_000),
        ],
        [(1, None), (2, "")],
        [],
    ],
)
def test_edge_case_round_trip_matches_reference(spark, tmp_path, library, rows):
    assert_same_rows(
        bpe_round_trip(spark, write_corpus(tmp_path, documents=rows)),
        reference_report(library, rows),
    )


def test_pre_tokenization_matches_reference_for_all_characters(
    spark, library, tokenizer
):
    code_points = [*range(0xD800), *range(0xE000, 0x110000)]
    texts = [
        "".join(map(chr, code_points[start : start + 4000]))
        for start in range(0, len(code_points), 3999)
    ]
    # Place letters and digits from recent Unicode versions next to older ones.
    texts.append("a\U00031350ࡰb 1\U00011f50\U0001d2c02 \U00031350\U00011f50!")
    words_df = create_df(spark, list(enumerate(texts))).select(
        "text", split_into_words(col("text"), tokenizer)
    )
    for text, words in words_df.collect():
        assert words == [
            text[start:end]
            for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
        ]


def test_encodes_each_word_once_across_segments_without_shuffling_positions(
    spark, configured, monkeypatch, library, tokenizer
):
    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rows = random_texts(200)
    encoded_words = []
    original_word_table = bpe._word_table

    def capture_words(words, encoder):
        encoded_words.extend(word for (word,) in words.collect())
        return original_word_table(words, encoder)

    monkeypatch.setattr(bpe, "_word_table", capture_words)
    encoded = encode_documents(
        create_df(spark, rows).repartition(4), tokenizer, passes=2, segment_bytes=600
    )
    assert {row.doc_id: row.ids for row in encoded.collect()} == {
        doc_id: library.encode(text).ids for doc_id, text in rows
    }
    assert len(encoded_words) == len(set(encoded_words)) > 100
    assert (
        encoded._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
        .count("Exchange")
        == 1
    )
    assert_same_rows(
        decode_documents(encoded, tokenizer).select("doc_id", "text"), rows
    )


def test_decoding_arbitrary_ids_matches_reference(spark, library, tokenizer):
    rng = random.Random(1)
    id_sequences = [
        rng.choices([*range(400), 50256, 50255, 99_999], k=rng.randrange(30))
        for _ in range(200)
    ]
    rows = [("a", "stale", ids, 1) for ids in [*id_sequences, None, [None, 64, None]]]
    encoded = spark.createDataFrame(
        rows, "row string, text string, ids array<int>, id int"
    )
    decoded = decode_documents(encoded, tokenizer)
    expected_texts = [
        library.decode(ids, skip_special_tokens=False) for ids in id_sequences
    ] + ["", "a"]
    assert decoded.columns == ["row", "text", "id"]
    assert_same_rows(decoded, [("a", text, 1) for text in expected_texts])


def test_overlapping_added_tokens_use_leftmost_longest_match(spark, tmp_path, library):
    extended = Tokenizer.from_str(library.to_str())
    extended.add_special_tokens(["<a>", "<a><b>", "b><", "\\E.*"])
    extended.save(f"{tmp_path}/extended.json")
    rows = random_texts(
        200, ["<a>", "<b>", "b><", "a>", " ", "x", "\\E.*", "<|endoftext|>"]
    )
    encoded = encode_documents(
        create_df(spark, rows), ByteLevelBpe.read(f"{tmp_path}/extended.json"), passes=1
    )
    assert {row.doc_id: row.ids for row in encoded.collect()} == {
        doc_id: extended.encode(text).ids for doc_id, text in rows
    }


def test_read_rejects_unsupported_tokenizer_and_unset_tokenizer_dir(
    tmp_path, library, monkeypatch
):
    (tmp_path / "other.json").write_text(
        json.dumps(json.loads(library.to_str()) | {"normalizer": {"type": "NFC"}})
    )
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelBpe.read(f"{tmp_path}/other.json")
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        ByteLevelBpe.read()
