"""Brute-force reference implementations of the corpus operators in pure Python."""

import hashlib
import re
import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations, groupby

import xxhash

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def fingerprint(text: str | None, shingle_size: int = 4) -> int:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
    hashes = [
        xxhash.xxh64(" ".join(words[i : i + shingle_size]), seed=42).intdigest()
        for i in starts
    ]
    bit_columns = zip(*(f"{h:064b}" for h in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def smallest_reachable(nodes: set[int], edges: list[tuple[int, int]]) -> dict[int, int]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    roots = {}
    for start in sorted(nodes):
        frontier = [start]
        while frontier:
            if (node := frontier.pop()) not in roots:
                roots[node] = start
                frontier += neighbours[node]
    return roots


def hamming_components(fingerprints: set[int], radius: int) -> dict[int, int]:
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    return smallest_reachable(fingerprints, edges)


def simhash_groups(docs: list[dict]) -> list[tuple]:
    fingerprints = [fingerprint(doc["text"]) for doc in docs]
    roots = hamming_components(set(fingerprints), 4)
    ids_by_root = defaultdict(set)
    for doc, simhash in zip(docs, fingerprints):
        ids_by_root[roots[simhash]].add(doc["doc_id"])
    return [
        (
            doc["doc_id"],
            f"{simhash:016x}",
            min(ids_by_root[roots[simhash]] - {None}, default=None),
        )
        for doc, simhash in zip(docs, fingerprints)
    ]


def find_base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_regex, re.ASCII | re.IGNORECASE), 2, 8),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
        ("hex", re.compile("[0-9a-f]+"), 0, 32),
    ]
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def order_of(doc: dict) -> int:
    return 2**63 - 1 if doc["doc_id"] is None else doc["doc_id"]


def repeated_spans(docs: list[dict], window_size: int = 50) -> list[tuple]:
    texts = [(doc["text"] or "").encode() for doc in docs]
    first_seen = {}
    for sort_key, data in sorted(zip(map(order_of, docs), texts)):
        for i in range(len(data) - window_size + 1):
            first_seen.setdefault(data[i : i + window_size], sort_key)
    rows = []
    for doc, data in zip(docs, texts):
        removal_mask, sort_key = bytearray(len(data)), order_of(doc)
        for i in range(len(data) - window_size + 1):
            if first_seen[data[i : i + window_size]] < sort_key:
                removal_mask[i : i + window_size] = b"\1" * window_size
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        n_spans = sum(is_removed for is_removed, _ in groupby(removal_mask))
        digest = hashlib.sha256(deduplicated).hexdigest()
        rows.append((doc["doc_id"], len(data), sum(removal_mask), n_spans, digest))
    return rows


def maximal_repeats(
    texts: list[bytes], min_length: int
) -> dict[bytes, set[tuple[int, int]]]:
    """Map each maximal repeat to its occurrences as (text index, offset) pairs."""
    occurrences = defaultdict(set)
    for text_idx, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                occurrences[text[start:end]].add((text_idx, start))

    def context_differs(hits: set[tuple[int, int]], offset: int) -> bool:
        contexts = [(text_idx, texts[text_idx], pos + offset) for text_idx, pos in hits]
        return (
            len(
                {
                    text[pos] if 0 <= pos < len(text) else -n - 1
                    for n, text, pos in contexts
                }
            )
            > 1
        )

    return {
        x: hits
        for x, hits in occurrences.items()
        if context_differs(hits, -1) and context_differs(hits, len(x))
    }


def quality_counts(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, x in enumerate(trigrams)
        if counts[x] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def pieces(doc_id: int | None, token_ids: list[int], capacity: int) -> list[tuple]:
    chunks = [
        token_ids[start : start + capacity]
        for start in range(0, len(token_ids), capacity)
    ]
    return [
        (
            doc_id,
            i,
            i * capacity,
            len(chunk),
            zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
        )
        for i, chunk in enumerate(chunks)
    ]


def find_overlap_offsets(
    text: str | None, item: str | None, window_size: int = 13
) -> set[int]:
    """Return the alignment offsets where ``window_size`` consecutive words have at most three mismatches."""
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (s or "").lower()) for s in (text, item)
    )
    item_positions = defaultdict(list)
    matches_by_offset = defaultdict(set)
    for i, word in enumerate(item_words):
        item_positions[word].append(i)
    for i, word in enumerate(doc_words):
        for item_pos in item_positions.get(word, ()):
            matches_by_offset[i - item_pos].add(item_pos)
    return {
        offset
        for offset, matches in matches_by_offset.items()
        if len(matches) >= window_size - 3
        for start in range(
            max(0, -offset),
            min(len(item_words), len(doc_words) - offset) - window_size + 1,
        )
        if len(matches.intersection(range(start, start + window_size)))
        >= window_size - 3
    }


def deduplicate_lines(docs: list[tuple[int, str]], min_chars: int) -> list[list[str]]:
    """Return each document's non-blank lines with duplicate blocks removed.

    A block is removed if it has at least ``min_chars`` characters and also occurs under a smaller ID.
    """
    non_blank_lines = [
        [line for line in text.split("\n") if line.strip()] for _, text in docs
    ]
    min_id_by_block: dict[tuple[str, ...], int] = {}
    for (doc_id, _), lines in zip(docs, non_blank_lines):
        for start, stop in combinations(range(len(lines) + 1), 2):
            if sum(map(len, block := tuple(lines[start:stop]))) >= min_chars:
                min_id_by_block[block] = min(doc_id, min_id_by_block.get(block, doc_id))
    deduplicated = []
    for (doc_id, _), lines in zip(docs, non_blank_lines):
        removed_indices = set()
        for start, stop in combinations(range(len(lines) + 1), 2):
            if min_id_by_block.get(tuple(lines[start:stop]), doc_id) < doc_id:
                removed_indices.update(range(start, stop))
        deduplicated.append(
            [line for i, line in enumerate(lines) if i not in removed_indices]
        )
    return deduplicated
