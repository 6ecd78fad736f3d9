"""Brute-force reference implementations of the operators in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from itertools import combinations, groupby

import regex


def split_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def normalized_words(text: str | None) -> tuple[str, ...]:
    return tuple(regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower()))


def windows(tokens: Sequence, size: int) -> list:
    return [tokens[start : start + size] for start in range(len(tokens) - size + 1)]


def repeated_spans(
    corpus: Mapping[int, Sequence], size: int
) -> dict[int, list[tuple[int, int]]]:
    """Return each sequence's maximal spans covered by windows that repeat in the corpus."""
    counts = Counter(
        window for tokens in corpus.values() for window in windows(tokens, size)
    )
    spans: dict[int, list[tuple[int, int]]] = {doc_id: [] for doc_id in corpus}
    for doc_id, tokens in corpus.items():
        doc_spans = spans[doc_id]
        for start, window in enumerate(windows(tokens, size)):
            if counts[window] > 1:
                span_start = (
                    doc_spans.pop()[0]
                    if doc_spans and doc_spans[-1][1] >= start
                    else start
                )
                doc_spans.append((span_start, start + size))
    return spans


def remove_spans(tokens: Sequence, spans: list[tuple[int, int]]) -> list:
    covered = {position for start, end in spans for position in range(start, end)}
    return [token for position, token in enumerate(tokens) if position not in covered]


def maximal_repeats(corpus: Mapping[int, bytes], min_length: int) -> dict[bytes, set]:
    """Return all occurrences of each repeated substring that is both left- and right-maximal."""
    occurrences = defaultdict(set)
    for doc_id, text in corpus.items():
        for start, end in combinations(range(len(text) + 1), 2):
            if end - start >= min_length:
                occurrences[text[start:end]].add((doc_id, start))

    def is_maximal(matches: set, offset: int) -> bool:
        positions = [(corpus[doc_id], start + offset) for doc_id, start in matches]
        adjacent_bytes = {
            text[pos] if 0 <= pos < len(text) else None for text, pos in positions
        }
        return len(matches) > 1 and (None in adjacent_bytes or len(adjacent_bytes) > 1)

    return {
        r: matches
        for r, matches in occurrences.items()
        if is_maximal(matches, -1) and is_maximal(matches, len(r))
    }


def jaccard_clusters(texts: Mapping[int, str | None]) -> dict[int, tuple[int, int]]:
    """Return each text's cluster id (the minimum id in its connected component) and degree.

    Two texts are linked when their 5-word shingles have a Jaccard similarity of at least 0.8.
    """
    shingles = {
        i: set(windows(split_words(t), 5)) or {split_words(t)}
        for i, t in texts.items()
        if split_words(t)
    }
    clusters, degrees = {i: i for i in texts}, Counter()
    for a, b in combinations(shingles, 2):
        if 5 * (overlap := len(shingles[a] & shingles[b])) >= 4 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees.update((a, b))
            low, high = sorted((clusters[a], clusters[b]))
            if low != high:
                clusters = {
                    i: low if label == high else label for i, label in clusters.items()
                }
    return {i: (clusters[i], degrees[i]) for i in texts}


def containment_scores(
    texts: Mapping[int, str | None], passages: Sequence[tuple], size: int
) -> dict[tuple, float]:
    """Return the highest shingle containment per (doc id, passage name), if at least 0.8."""
    scores: dict[tuple, float] = {}
    tokenized = [
        (name, words)
        for name, text in passages
        if name is not None and (words := normalized_words(text))
    ]
    for width, group in groupby(tokenized, lambda passage: min(len(passage[1]), size)):
        passage_shingles = [(name, set(windows(words, width))) for name, words in group]
        for doc_id, text in texts.items():
            doc_shingles = set(windows(normalized_words(text), width))
            for name, shingles in passage_shingles:
                if 5 * (overlap := len(shingles & doc_shingles)) >= 4 * len(shingles):
                    scores[doc_id, name] = max(
                        scores.get((doc_id, name), 0), overlap / len(shingles)
                    )
    return scores


def quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_repeat_words = sum(end - start for start, end in repeated_spans({0: words}, 5)[0])
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
    )


def validated_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match: str) -> bool:
        luhn_digits = (
            sum(divmod(d << i % 2, 10))
            for i, d in enumerate(reversed(extract_digits(match)))
        )
        return 13 <= len(extract_digits(match)) <= 19 and sum(luhn_digits) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
