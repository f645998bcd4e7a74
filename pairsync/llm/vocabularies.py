"""Loaders for the vocabulary files of public tokenizers."""

import json
import os
from dataclasses import dataclass
from functools import cache
from typing import Self

DEFAULT_BPE_FILE = "byte_bpe_50k.json"

# Pre-tokenization regex for byte-level tokenizers, with placeholders for the letter and number character classes.
WORD_PATTERN = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^\s{letter}{number}]+|\s+(?!\S)|\s+"

# Bytes that a byte-level vocabulary maps to themselves. The rest map to consecutive code points starting at U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def resolve_vocabulary_path(path: str | None, default_file: str) -> str:
    """Return ``path``, or else ``default_file`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if not path and not os.environ.get("TOKENIZER_DIR"):
        raise ValueError(
            f"give the path of a vocabulary, or set TOKENIZER_DIR to the folder with {default_file}"
        )
    return path or os.path.join(os.environ["TOKENIZER_DIR"], default_file)


@dataclass(frozen=True)
class ByteLevelBpe:
    """A byte-level BPE tokenizer, with ``pieces`` keyed by id and ``added_tokens`` matched before pre-tokenization.

    ``word_encoder`` is the JSON config of a tokenizer that treats its entire input as a single word.
    """

    pieces: dict[int, bytes]
    added_tokens: tuple[str, ...]
    word_encoder: str

    @classmethod
    def read(cls, path: str | None = None) -> Self:
        """Load a ``tokenizers`` JSON file, rejecting tokenizers that cannot encode each word independently."""
        with open(
            resolve_vocabulary_path(path, DEFAULT_BPE_FILE), encoding="utf-8"
        ) as file:
            config = json.load(file)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        is_supported = (
            (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
            and pre_tokenizer.get("use_regex", True)
            and not (
                config["normalizer"]
                or pre_tokenizer["add_prefix_space"]
                or model["dropout"]
            )
            and not any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            )
        )
        if not is_supported:
            raise ValueError(
                "only byte-level BPE without normalizing, prefix space, dropout or stripping is supported"
            )
        unprintable_bytes = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        byte_map = dict(enumerate(unprintable_bytes, 0x100))
        pieces = {
            token_id: piece.translate(byte_map).encode("latin-1")
            for piece, token_id in model["vocab"].items()
        }
        pieces |= {token["id"]: token["content"].encode() for token in added_tokens}
        word_config = config | {
            "pre_tokenizer": pre_tokenizer | {"use_regex": False},
            "truncation": None,
            "padding": None,
        }
        return cls(
            pieces,
            tuple(token["content"] for token in added_tokens),
            json.dumps(word_config),
        )


@cache
def java_word_pattern() -> str:
    """Build ``WORD_PATTERN`` for the JVM, which may use an older Unicode version than the ``tokenizers`` library.

    Code points that are unassigned in the JVM are classified as letters or numbers by probing the library.
    """
    from tokenizers.pre_tokenizers import ByteLevel

    pretokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    # Only the first four Unicode planes contain letters and numbers.
    probe_texts = (
        "".join(map(chr, code_points))
        for code_points in (range(0x100, 0xD800), range(0xE000, 0x40000))
    )
    char_ranges = [
        (text[start], text[end - 1])
        for text in probe_texts
        for _, (start, end) in pretokenize(text)
    ]

    def build_char_class(example: str, category: str) -> str:
        ranges = "".join(
            f"{first}-{last}"
            for first, last in char_ranges
            if len(pretokenize(example + first)) == 1
        )
        return rf"\p{{{category}}}[\p{{Cn}}&&[{ranges}]]"

    return WORD_PATTERN.format(
        letter=build_char_class("a", "L"), number=build_char_class("0", "N")
    )
