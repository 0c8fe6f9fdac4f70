"""Brute-force reference implementations of the operators."""

import re
from collections import Counter
from fractions import Fraction

from xxhash import xxh64_intdigest


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_base_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def digits(span: str) -> str:
        return re.sub("[^0-9]", "", span)

    def is_card_number(span: str) -> bool:
        luhn_digits = "".join(
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits(span)[::-1])
        )
        return 13 <= len(digits(span)) <= 19 and sum(map(int, luhn_digits)) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda span: max(map(int, span.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda span: 9 <= len(digits(span)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pat, check) in rules.items()
        for m in re.finditer(pat, text)
        if check(m[0])
    ]


def remove_duplicate_spans(texts: list[str | None], window: int) -> list[list[str]]:
    seen, results = set(), []
    for tokens in map(words, texts):
        duplicate_positions = set()
        for start in range(len(tokens) - window + 1):
            ngram = tuple(tokens[start : start + window])
            if ngram in seen:
                duplicate_positions.update(range(start, start + window))
            seen.add(ngram)
        results.append(
            [word for i, word in enumerate(tokens) if i not in duplicate_positions]
        )
    return results


def compute_base_statistics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    stats = (
        len(tokens),
        len("".join(tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (
        *stats,
        len(repeated),
        len(tokens) < 50 or 100 * len(repeated) > 50 * len(tokens),
    )


def simhash(text: str | None) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, min(len(tokens), 1)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while pending_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def compute_capped_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    targets, remaining = {}, set(sizes)
    while remaining:
        rate = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = {
            source
            for source in remaining
            if rate * weights[source] > max_epochs * sizes[source]
        }
        targets |= {
            source: min(rate * weights[source], max_epochs * sizes[source])
            for source in capped or remaining
        }
        remaining -= capped or remaining
    return targets


def apportion_by_highest_quotient(
    targets: dict[str, float], caps: dict[str, int], n_seats: int
) -> list[str]:
    """Return the source allocated each seat, in order, by the Webster (Sainte-Lague) method."""
    order, allocated = [], Counter()
    for _ in range(n_seats):
        eligible = [
            source for source in sorted(targets) if allocated[source] < caps[source]
        ]
        order.append(
            max(
                eligible,
                key=lambda source: Fraction(targets[source])
                / (2 * allocated[source] + 1),
            )
        )
        allocated[order[-1]] += 1
    return order


def min_max_partition_size(sizes: list[int], n_partitions: int) -> int:
    """Minimize the largest partition size by dynamic programming over all contiguous partitionings."""
    best = [sum(sizes[:end]) for end in range(len(sizes) + 1)]
    totals = best.copy()
    for _ in range(n_partitions - 1):
        best = [
            min(max(best[cut], totals[end] - totals[cut]) for cut in range(end + 1))
            for end in range(len(best))
        ]
    return best[-1]


def common_prefix_length(left: str, right: str) -> int:
    return next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )


def is_checkpoint(length: int) -> bool:
    return len(f"{length:b}".rstrip("0")) <= 4


def checkpoint_similarity(left: str, right: str) -> float:
    prefix_length = next(
        filter(is_checkpoint, range(common_prefix_length(left, right), -1, -1))
    )
    return 1.0 if left == right else prefix_length / max(len(left), len(right))


def likeness(left: str, right: str) -> float:
    prefix_length = common_prefix_length(left, right)
    suffix_length = common_prefix_length(
        left[prefix_length:][::-1], right[prefix_length:][::-1]
    )
    return (
        1.0
        if left == right
        else (prefix_length + suffix_length) / max(len(left), len(right))
    )
