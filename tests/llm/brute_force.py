"""Plain Python reference implementations of the operators, not designed to scale."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import numpy as np
import xxhash
from tokenizers import Tokenizer


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def spark_hash(*values):
    """Compute Spark's ``xxhash64`` of strings and NumPy integers, skipping nulls."""
    hashed = 42
    for value in (value for value in values if value is not None):
        data = value.encode() if isinstance(value, str) else value.tobytes()
        hashed = xxhash.xxh64_intdigest(data, hashed)
    return hashed - (hashed >> 63 << 64)


def vocabulary_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name):
    return Tokenizer.from_file(vocabulary_file(name))


def token_ids(name, text, eos_id):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id]


def ids_crc32(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def text_statistics(text):
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = windows(doc_words, 5)
    counts = Counter(ngrams)
    repeated_indices = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(doc_words),
        "word_chars": sum(map(len, doc_words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_indices),
    }


def remove_repeated_windows(texts, width):
    """Return each text's words, dropping those covered by an n-gram seen earlier in corpus order."""
    seen, results = set(), []
    for text in texts:
        doc_words, removed_indices = words(text), set()
        for start, window in enumerate(windows(doc_words, width)):
            if window in seen:
                removed_indices.update(range(start, start + width))
            seen.add(window)
        results.append(
            [
                word
                for index, word in enumerate(doc_words)
                if index not in removed_indices
            ]
        )
    return results


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def near_duplicates(texts, width=5, threshold=0.8):
    """Given texts keyed by ID, return each one's component and degree in the Jaccard similarity graph."""
    shingle_sets = {
        doc_id: set(windows(words(text), width)) or {tuple(words(text))}
        for doc_id, text in texts.items()
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    candidates = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    edges = [
        (a, b)
        for a, b in candidates
        if len(shingle_sets[a] & shingle_sets[b])
        / len(shingle_sets[a] | shingle_sets[b])
        >= threshold
    ]
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    return {
        doc_id: (root, degrees[doc_id])
        for doc_id, root in components(shingle_sets, edges).items()
    }


def mix_targets(sizes, weights, budget_fraction, max_epochs):
    """Allocate the budget by weight, capping sources at ``max_epochs`` and redistributing the excess."""
    capped = {}
    while uncapped_sources := [source for source in sizes if source not in capped]:
        remaining_budget = budget_fraction * sum(sizes.values()) - sum(capped.values())
        total_weight = sum(weights[source] for source in uncapped_sources) or 1
        targets = {
            source: remaining_budget * weights[source] / total_weight
            for source in uncapped_sources
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in targets
            if targets[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped
    return capped


def duplicate_spans(texts, window):
    """Return each text's maximal byte spans covered by windows that occur more than once in the corpus."""
    encoded = [(text or "").encode() for text in texts]
    ngrams_by_doc = [
        [data[i : i + window] for i in range(len(data) - window + 1)]
        for data in encoded
    ]
    counts = Counter(ngram for doc_ngrams in ngrams_by_doc for ngram in doc_ngrams)
    results = []
    for doc_ngrams in ngrams_by_doc:
        spans = []
        for start in (i for i, ngram in enumerate(doc_ngrams) if counts[ngram] > 1):
            span_start = spans.pop()[0] if spans and start <= spans[-1][1] else start
            spans.append((span_start, start + window))
        results.append(spans)
    return results


def remove_spans(text, spans):
    data = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del data[start:end]
    return bytes(data)


def group_conversations(rows):
    """Group ``(id, turn, role, text)`` rows into ordered ``(role, text)`` turns per conversation."""
    normalized = [
        (c, turn is not None, turn, role or "", text or "")
        for c, turn, role, text in rows
    ]
    turns = defaultdict(list)
    for conv_id, _, _, role, text in sorted(
        row for row in normalized if row[0] is not None
    ):
        turns[conv_id].append((role, text))
    return dict(turns)


def trie_report(turns):
    """Build the sorted trie report rows from each conversation's turns."""
    rows = []

    def visit(conv_ids, depth, turn_length, parent_id):
        children = defaultdict(list)
        for conv_id in conv_ids:
            children[tuple(turns[conv_id][depth : depth + 1])].append(conv_id)
        digest = hashlib.sha256(
            ",".join(map(str, children.pop((), []))).encode()
        ).hexdigest()
        n_leaves = int(not children)
        chars_saved = (len(conv_ids) - 1) * turn_length
        for ((_, text),), child_conv_ids in children.items():
            child_leaves, child_chars_saved = visit(
                child_conv_ids, depth + 1, len(text), conv_ids[0]
            )
            n_leaves = n_leaves + child_leaves
            chars_saved = chars_saved + child_chars_saved
        counts = len(conv_ids), len(children), n_leaves, chars_saved
        rows.append((conv_ids[0], depth, parent_id, *counts, digest))
        return n_leaves, chars_saved

    if turns:
        visit(sorted(turns), 0, 0, None)
    return sorted(rows)


def hard_negatives(
    rows, anchor_ids, n_positives=5, n_negatives=10, percent_range=(30, 90)
):
    """Mine hard negatives from valid ``(id, label, vector)`` rows and return the sorted results."""
    labels = {vec_id: label for vec_id, label, _ in rows}
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, _, vector in rows
    }
    mined = []
    for anchor in anchor_ids:
        scores = {
            i: sum(x * y for x, y in zip(vectors[anchor], vectors[i])) for i in vectors
        }
        ranked = sorted(scores.keys() - {anchor}, key=lambda i: (-scores[i], i))
        negative_ids = [i for i in ranked if labels[i] != labels[anchor]]
        for positive in [i for i in ranked if labels[i] == labels[anchor]][
            :n_positives
        ]:
            low, high = (percent * scores[positive] for percent in percent_range)
            eligible_ids = [i for i in negative_ids if low <= 100 * scores[i] <= high]
            for rank, negative in enumerate(eligible_ids[:n_negatives], 1):
                mined.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(mined)
