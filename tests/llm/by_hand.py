"""Naive reference implementations of selected text operators."""

import re
from collections import Counter
from itertools import combinations

REFERENCE_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid_pii(pii_type, candidate):
    digits = [int(digit) for digit in candidate if digit.isdigit()]
    luhn = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    if pii_type == "ip":
        return max(map(int, candidate.split("."))) <= 255
    rules = {
        "card": 16 <= len(digits) <= 19 and luhn % 10 == 0,
        "phone": 8 <= len(digits) <= 15,
    }
    return rules.get(pii_type, True)


def reference_pii_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, pattern in REFERENCE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_pii(pii_type, match[0])
    ]


def shingles_by_hand(text):
    words = (text or "").lower().encode().split()
    return Counter(tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)))


def reference_similarity(x, y):
    weights = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        count / sum(n * max(c / a, d / b) for (c, d), n in weights.items())
        for (a, b), count in weights.items()
        if a and b
    )


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def reference_duplicate_clusters(texts, is_candidate_pair=lambda a, b: True):
    shingle_counts = [shingles_by_hand(text) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if is_candidate_pair(a, b)
        and reference_similarity(shingle_counts[a], shingle_counts[b]) >= 0.8 - 1e-9
    ]
    return reference_connected_components(range(len(texts)), edges).items()
