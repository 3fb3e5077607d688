"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations

import numpy as np

Documents = Sequence[tuple[int | None, str | None]]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node in `edges` to the minimum node id in its connected component."""
    edges = list(edges)
    labels = {node: node for edge in edges for node in edge}
    while unconverged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unconverged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def similar_documents(
    documents: Documents, shingle_words: int, threshold: float
) -> list[tuple]:
    shingle_sets = []
    for doc_id, text in documents:
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingle_sets.append(
            (doc_id, {tuple(words[start : start + shingle_words]) for start in starts})
        )
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if doc_id is not None and shingles
    ]
    min_jaccard = Fraction(str(threshold))
    components = connected_components(
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(candidates, 2)
        if (overlap := len(a & b))
        and overlap >= min_jaccard * (len(a) + len(b) - overlap)
    )
    return [
        (
            doc_id,
            len(shingles),
            components.get(doc_id, doc_id),
            components.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, shingles in shingle_sets
    ]


def remove_duplicate_passages(documents: Documents, window: int) -> list[tuple]:
    """Return (doc_id, word count, removed word count, remaining words joined by spaces) for each document."""
    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in documents]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(doc for doc in tokenized_docs if doc[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_by_ngram.setdefault(tuple(words[start : start + window]), doc_id)
    rows = []
    for doc_id, words in tokenized_docs:
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if (
                doc_id is not None
                and first_doc_by_ngram[tuple(words[start : start + window])] < doc_id
            ):
                removed_positions.update(range(start, start + window))
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        rows.append(
            (doc_id, len(words), len(removed_positions), " ".join(remaining_words))
        )
    return rows


def as_vector(embedding: Sequence[float | None] | None) -> np.ndarray | None:
    """Widen the stored float32 values to float64. Return None for null, empty, non-finite or all-zero data."""
    if (
        not embedding
        or None in embedding
        or not all(map(math.isfinite, embedding))
        or not any(embedding)
    ):
        return None
    return np.array(embedding, np.float32).astype(np.float64)


def embedding_duplicates(embeddings: Sequence[tuple], threshold: float) -> list[tuple]:
    candidates = [
        (row_index, vec_id, (label, len(vector)), vector / np.linalg.norm(vector))
        for row_index, (vec_id, embedding, label) in enumerate(embeddings)
        if None not in (vec_id, label) and (vector := as_vector(embedding)) is not None
    ]
    edges = [
        (a, b)
        for a, b in combinations(candidates, 2)
        if a[2] == b[2] and a[3] @ b[3] >= threshold
    ]
    degrees = np.bincount(
        [node[0] for edge in edges for node in edge], minlength=len(embeddings)
    ).tolist()
    components = connected_components((a[1], b[1]) for a, b in edges)
    assignments = [
        (vec_id, components.get(vec_id, vec_id)) for vec_id, _, _ in embeddings
    ]
    return [
        (vec_id, degree, component_id, component_id == vec_id)
        for (vec_id, component_id), degree in zip(assignments, degrees)
    ]


def nearest_neighbours(
    embeddings: Sequence[tuple], query_ids: Iterable[int], k: int
) -> list[tuple]:
    vectors = {
        row[0]: vector
        for row in embeddings
        if row[0] is not None and (vector := as_vector(row[1])) is not None
    }
    rows = []
    for query_id in set(query_ids) & vectors.keys():
        query = vectors[query_id]
        scores = [
            (-float(query @ v), i)
            for i, v in vectors.items()
            if i != query_id and len(v) == len(query)
        ]
        rows += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return rows
