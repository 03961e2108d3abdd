"""Brute-force reference implementations of the corpus operators. A corpus is a dict mapping `doc_id` to text."""

import re
from collections import Counter
from itertools import combinations

from xxhash import xxh64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def _remove_masked_bytes(doc_id: int, data: bytes, mask: bytearray) -> tuple:
    kept = bytes(byte for byte, is_masked in zip(data, mask) if not is_masked)
    return doc_id, len(data), sum(mask), len(re.findall(b"\x01+", mask)), kept


def without_repeated_bytes(corpus: dict, length: int) -> list[tuple]:
    """Deduplicate `length`-byte substrings and return (doc_id, n_bytes, n_removed, n_spans, kept) rows."""
    seen, rows = set(), []
    for doc_id, text in sorted(corpus.items()):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                mask[start : start + length] = b"\x01" * length
            seen.add(window)
        rows.append(_remove_masked_bytes(doc_id, data, mask))
    return rows


def without_repeated_sentences(
    corpus: dict, min_sentences: int, min_words: int, long_span_words: int
) -> list[tuple]:
    """Deduplicate sentence spans, checking every qualifying span rather than only the shortest.

    Rows have the same fields as those from `without_repeated_bytes`.
    """
    seen, rows = set(), []
    for doc_id, text in sorted(corpus.items()):
        data = (text or "").encode()
        mask = bytearray(len(data))
        sentence_starts = []
        sentence_ended = True
        for word in re.finditer(rb"(\S+)(\s*)", data):
            sentence_starts += [word.start()] * sentence_ended
            sentence_ended = b"\n" in word[2] or bool(
                re.search(rb"[.!?][\"')\]]?\Z", word[1])
            )
        for (start_index, start), (end_index, end) in combinations(
            enumerate([*sentence_starts, len(data)]), 2
        ):
            span = tuple(data[start:end].split())
            if len(span) >= long_span_words or (
                end_index - start_index >= min_sentences and len(span) >= min_words
            ):
                if span in seen:
                    mask[start:end] = b"\x01" * (end - start)
                seen.add(span)
        rows.append(_remove_masked_bytes(doc_id, data, mask))
    return rows


def quality_counts(text: str | None) -> tuple:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """Return the SimHash fingerprint as an unsigned 64-bit integer."""
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_words + 1, min(len(words), 1)))
    hashes = [
        f"{xxh64_intdigest(b' '.join(words[start : start + shingle_words]), 42):064b}"
        for start in starts
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def cluster_by_hamming_distance(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    """Map each key to the smallest key in its connected component, comparing all pairs of fingerprints."""
    labels = {key: key for key in fingerprints}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def allocate_budget(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    """Return each source's target size, redistributing the excess by weight until no source exceeds its cap."""
    capped, allocations = {source: 0.0 for source in sizes if weights[source] <= 0}, {}
    while len(capped) < len(sizes):
        remaining, uncapped = (
            budget * sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        allocations = {
            source: remaining
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: cap
            for source in uncapped
            if allocations[source] > (cap := max_epochs * sizes[source])
        }
        if not newly_capped:
            break
        capped |= newly_capped
    return allocations | capped
