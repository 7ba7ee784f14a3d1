"""Brute-force reference implementations for logic that can't be expressed in SQL."""

import hashlib
import math
import re

import numpy as np


def compute_hashed_embedding(text, dimension=384):
    counts = np.zeros(dimension)
    for word in re.findall("[A-Za-z0-9]+", text or ""):
        counts[
            int(hashlib.md5(word.lower().encode()).hexdigest()[:8], 16) % dimension
        ] += 1
    return counts / np.linalg.norm(counts) if counts.any() else None


def assert_embedding_matches(vector, text, dimension=384):
    expected = compute_hashed_embedding(text, dimension)
    assert vector == (
        None if expected is None else expected.astype(np.float32).tolist()
    )


def get_valid_vectors(rows, key, dimension=384):
    def is_valid_vector(vector):
        return len(vector or ()) == dimension and all(
            value is not None and math.isfinite(value) for value in vector
        )

    return {
        row[key]: np.float32(row["embedding"]).astype(float)
        for row in rows
        if is_valid_vector(row["embedding"])
    }


def nearest(query, vectors_by_id, k=5):
    """Return (distance, id) pairs for the k nearest neighbors by Euclidean distance."""
    return sorted(
        (round(math.dist(query, vector), 6), key)
        for key, vector in vectors_by_id.items()
    )[:k]


def cosine(left, right):
    return round(float(left @ right / np.linalg.norm(left) / np.linalg.norm(right)), 6)


def compute_roc_auc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    margins = scores[labels][:, None] - scores[~labels]
    return ((margins > 0) + (margins == 0) / 2).mean()
