"""Brute-force reference implementations of the operators in plain Python, one text or one pair at a time."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, cycle


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def sliding_windows(sequence: list, width: int) -> list[tuple]:
    return [
        tuple(sequence[start : start + width])
        for start in range(len(sequence) - width + 1)
    ]


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    tokens = tokenize(ascii_lower(text))
    return set(sliding_windows(tokens, min(width, len(tokens)))) if tokens else set()


def links(
    texts: list, width: int = 5, threshold_pct: int = 75
) -> dict[tuple[int, int], tuple[int, int]]:
    """Return the shingle intersection and union sizes of each text pair that meets the Jaccard similarity threshold."""
    shingle_sets = [shingles(text, width) for text in texts]
    similar_pairs = {}
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            intersection = len(left & right)
            if 100 * intersection >= threshold_pct * (
                union := len(left) + len(right) - intersection
            ):
                similar_pairs[i, j] = intersection, union
    return similar_pairs


def classes(texts: list, width: int = 5, threshold_pct: int = 75) -> list[int]:
    labels = list(range(len(texts)))
    for i, j in links(texts, width, threshold_pct):
        low, high = sorted((labels[i], labels[j]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def compute_contamination(
    texts: list, items: list[tuple], window: int = 13
) -> list[tuple[int, int, list]]:
    """Return the word count, contaminated word count and matching item IDs for each text."""
    index_by_width = defaultdict(lambda: defaultdict(set))
    for item_id, item in items:
        if words := alphanumeric_words(item):
            for ngram in sliding_windows(words, min(window, len(words))):
                index_by_width[len(ngram)][ngram].add(item_id)
    results = []
    for text in texts:
        words = alphanumeric_words(text)
        matched_positions = set()
        matched_ids = set()
        for width, ngram_index in index_by_width.items():
            for start, ngram in enumerate(sliding_windows(words, width)):
                if ngram in ngram_index:
                    matched_positions.update(range(start, start + width))
                    matched_ids |= ngram_index[ngram]
        results.append(
            (len(words), len(matched_positions), sorted(matched_ids - {None}))
        )
    return results


def compute_quality_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines, and words in repeated trigrams."""
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    trigrams = sliding_windows(words, 3)
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def is_luhn_valid(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def get_digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: all(int(octet) <= 255 for octet in match.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 16 <= len(get_digits(match)) <= 19
            and is_luhn_valid(get_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(get_digits(match)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        if pii_type != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def compute_mixing_targets(
    sizes: dict, weights: tuple, scale: float, max_rate: float
) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    active_weights, budget, targets = (
        dict(zip(names, cycle(weights))),
        Fraction(scale) * sum(sizes.values()),
        {},
    )
    while active_weights:
        shares = {
            name: budget * weight / sum(active_weights.values())
            for name, weight in active_weights.items()
        }
        capped = [
            name for name, share in shares.items() if share > max_rate * sizes[name]
        ]
        if not capped:
            return targets | {name: float(share) for name, share in shares.items()}
        for name in capped:
            targets[name] = max_rate * sizes[name]
            budget -= Fraction(targets[name])
            del active_weights[name]
    return targets


def evaluate_url_rules(
    url: str | None, rules: list[tuple], default: str = "allow"
) -> tuple:
    """Return the URL's host and path, the most specific matching rule, and the verdict."""
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = ascii_lower(host)
    for host_variant in (
        host,
        re.sub(r":[0-9]*\Z", "", host.rpartition("@")[2]).removesuffix("."),
    ):
        matching_rules = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for domain, prefix, verdict in rules
            if f".{host_variant}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        if matching_rules:
            *_, verdict, rule = max(matching_rules)
            return host, path, rule if host_variant == host else None, verdict
    return host, path, None, default


class SuffixTree:
    """A probabilistic suffix tree with a dictionary of next-token counts per context. ``None`` is the end token."""

    def __init__(
        self,
        texts: list,
        max_depth: int = 3,
        min_count: int = 20,
        min_divergence: float = 0.01,
    ):
        self.counts = defaultdict(Counter)
        for tokens in map(self.sequence, texts):
            for pos, token in enumerate(tokens):
                for depth in range(min(pos, max_depth) + 1):
                    self.counts[tuple(tokens[pos - depth : pos])][token] += 1
        self.totals = {
            context: next_counts.total() for context, next_counts in self.counts.items()
        }
        candidates = [
            context
            for context, total in self.totals.items()
            if context and total >= min_count
        ]
        selected = [
            context
            for context in candidates
            if self.divergence(context) >= min_divergence
        ]
        self.retained = {
            context[start:] for context in selected for start in range(len(context))
        }

    @staticmethod
    def sequence(text: str | None) -> list:
        return [*tokenize(ascii_lower(text)), None]

    def probability(self, token, context: tuple) -> float:
        next_counts = self.counts[context]
        total = self.totals.get(context, 0)
        if not context:
            return (next_counts[token] + 1) / (total + len(next_counts) + 1)
        return (
            max(next_counts[token] - 1, 0)
            + len(next_counts) * self.probability(token, context[1:])
        ) / total

    def divergence(self, context: tuple) -> float:
        next_counts = self.counts[context]
        total = self.totals[context]
        ratios = {
            token: max(count - 2, 0) / self.probability(token, context[1:])
            for token, count in next_counts.items()
        }
        return sum(
            next_counts[token]
            / total
            * math.log((ratios[token] + len(next_counts)) / total)
            for token in next_counts
        )

    def scores(self, text: str | None) -> tuple[int, int, float, float]:
        """Return the token count, in-vocabulary token count, and the unigram and longest-context log10 likelihoods."""
        tokens = self.sequence(text)
        unigram_score = 0.0
        context_score = 0.0
        for pos, token in enumerate(tokens):
            start = pos
            while start and tuple(tokens[start - 1 : pos]) in self.retained:
                start -= 1
            unigram_score += math.log10(self.probability(token, ()))
            context_score += math.log10(
                self.probability(token, tuple(tokens[start:pos]))
            )
        return (
            len(tokens),
            sum(token in self.counts[()] for token in tokens),
            unigram_score,
            context_score,
        )
