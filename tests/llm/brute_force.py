"""Brute-force reference implementations of the operators, written for clarity rather than speed."""

import hashlib
import re
from collections import Counter
from itertools import combinations, groupby


def sha256(data):
    return hashlib.sha256(
        data if isinstance(data, bytes) else data.encode()
    ).hexdigest()


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def whitespace_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(words, width):
    """Return n-grams of ``width`` words. Shorter, non-empty input produces a single n-gram of all its words."""
    return (
        [tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))]
        if words
        else []
    )


def high_confidence_secrets(text):
    """Return the number of secrets of each kind and a digest of their spans."""
    assignment_pattern = r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 8),
        ("access", "(AKIA[A-Z0-9]+)", 16),
        ("hex", "([0-9a-f]+)", 32),
    ]
    findings = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    counts = Counter(rule_index for _, rule_index, _ in findings)
    return (
        counts[0],
        counts[1],
        counts[2],
        sha256(",".join(span for _, _, span in findings)),
    )


def contamination_stats(text, benchmark, width=10):
    words = normalized_words(text)
    matched_positions = set()
    matched_item_ids = set()
    item_ids_by_window = {}
    for item_id, item_text in benchmark:
        for window in windows(normalized_words(item_text), width):
            item_ids_by_window.setdefault(window, set()).add(item_id)
    for length in {len(window) for window in item_ids_by_window}:
        for i in range(len(words) - length + 1):
            if (window := tuple(words[i : i + length])) in item_ids_by_window:
                matched_positions.update(range(i, i + length))
                matched_item_ids |= item_ids_by_window[window] - {None}
    return (
        len(words),
        len(matched_positions),
        len(matched_item_ids),
        sha256(",".join(sorted(map(str, matched_item_ids)))),
        bool(matched_positions),
    )


def has_fuzzy_match(window, words, slop):
    def contains_subsequence(span):
        remaining = iter(span)
        return all(word in remaining for word in window)

    return any(
        contains_subsequence(words[i : i + len(window) + slop])
        for i in range(len(words))
    )


def quality_counts(text):
    words = whitespace_words(text)
    lines = [line for line in (text or "").split("\n") if whitespace_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def license_phrase_stats(text):
    words = normalized_words(text)
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in phrases.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def without_repeats(texts, min_length):
    """Remove duplicate substrings and yield each text's original byte length, removed spans and remaining bytes."""
    texts = [(text or "").encode() for text in texts]
    hash_counts = Counter(
        hash(text[i : i + min_length])
        for text in texts
        for i in range(len(text) - min_length + 1)
    )
    for text in texts:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - min_length + 1):
            if hash_counts[hash(text[i : i + min_length])] > 1:
                duplicate_mask[i : i + min_length] = b"\1" * min_length
        runs = [
            list(positions)
            for is_duplicate, positions in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield len(text), [(run[0], run[-1] + 1) for run in runs], deduplicated


def jaccard_clusters(rows, width, threshold_percent):
    """Yield each row's ID and distinct shingle count, followed by its cluster's minimum ID and size."""
    shingle_sets = [
        set(windows(whitespace_words(ascii_lower(row[1])), width)) for row in rows
    ]
    clusters = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = clusters[left] | clusters[right]
            for member in merged:
                clusters[member] = merged
    for row, shingles, members in zip(rows, shingle_sets, clusters):
        ids = {rows[member][0] for member in members} - {None}
        yield row[0], len(shingles), min(ids, default=None), len(members)
