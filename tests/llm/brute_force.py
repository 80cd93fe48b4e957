"""Brute-force reference implementations of the exact operators, on lists of (doc_id, text)."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import cache
from itertools import combinations, groupby
from os.path import commonprefix


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def consecutive_runs(positions: set[int]) -> list[tuple[int, int]]:
    """Return the maximal runs of consecutive positions, with exclusive ends."""
    grouped = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    return [
        (run[0][1], run[-1][1] + 1) for run in (list(group) for _, group in grouped)
    ]


def within_one_edit(a: str, b: str) -> bool:
    """Return whether the Levenshtein distance between two strings is at most 1."""
    if abs(len(a) - len(b)) > 1:
        return False
    prefix_len = len(commonprefix([a, b]))
    return (
        a[prefix_len + 1 :] in (b[prefix_len + 1 :], b[prefix_len:])
        or a[prefix_len:] == b[prefix_len + 1 :]
    )


def edit_distance(a: str, b: str) -> int:
    """Return the Levenshtein distance between two strings."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def dedup_lines(docs: list[tuple]) -> dict[int, str | None]:
    """Remove non-blank lines within edit distance 1 of any earlier line."""
    seen_lines, result = [], {}
    for doc_id, text in sorted(dict(docs).items()):
        kept_lines = []
        for line in (text or "").split("\n"):
            if not line.strip() or not any(
                within_one_edit(line, other) for other in seen_lines
            ):
                kept_lines.append(line)
            if line.strip():
                seen_lines.append(line)
        result[doc_id] = text and "\n".join(kept_lines)
    return result


def shingles(text: str | None, width: int) -> set[tuple]:
    """Return a text's word shingles."""
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def jaccard_links(
    docs: list[tuple], width: int, threshold_pct: int
) -> dict[tuple, float]:
    """Return the Jaccard similarity of every document pair that meets the threshold."""
    shingle_sets = sorted((doc_id, shingles(text, width)) for doc_id, text in docs)
    return {
        (left, right): overlap / (len(a) + len(b) - overlap)
        for (left, a), (right, b) in combinations(shingle_sets, 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)
    }


def components(nodes: list[int], edges: list[tuple]) -> dict[int, int]:
    """Find connected components by propagating the minimum id along edges until convergence."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def normalize_words(text: str | None) -> list[str]:
    """Split text into the normalized words used for decontamination."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_contamination(
    docs: list[tuple], items: list[tuple], window: int = 10
) -> list[tuple]:
    """Match all document n-grams against the benchmark. Return (doc_id, hit_spans, item_ids) rows."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = normalize_words(text)
        for start in range(max(len(words) - window + 1, min(len(words), 1))):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    result = []
    for doc_id, text in docs:
        words = normalize_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        result.append(
            (doc_id, tuple(consecutive_runs(hit_positions)), tuple(sorted(matched_ids)))
        )
    return result


def remove_duplicate_substrings(docs: list[tuple], length: int = 50) -> list[tuple]:
    """Remove `length`-byte substrings seen under a lower id. Return (doc_id, removed spans, kept bytes) rows."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_doc_ids: dict[bytes, int] = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_ids.setdefault(data[start : start + length], doc_id)
    result = []
    for doc_id, data in encoded:
        removed_offsets = set()
        for start in range(0 if doc_id is None else len(data) - length + 1):
            if first_doc_ids[data[start : start + length]] < doc_id:
                removed_offsets.update(range(start, start + length))
        kept_bytes = bytes(
            byte for offset, byte in enumerate(data) if offset not in removed_offsets
        )
        result.append((doc_id, tuple(consecutive_runs(removed_offsets)), kept_bytes))
    return result


def _digits(value: str) -> list[int]:
    return [int(c) for c in value if c.isdigit()]


def _is_card_number(value: str) -> bool:
    digits = _digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(_digits(value)) <= 15,
    ),
}


def find_pii(text: str | None) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each valid PII pattern match, sorted by start offset."""
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def letter_runs(text: str | None) -> list[str]:
    """Return the runs of Latin-1 letters."""
    return re.findall("[a-zÀ-ÿ]+", ascii_lower(text))


def spelling_variants(
    tokens: Iterable[str], min_length: int = 7, min_count: int = 2, min_ratio: int = 10
) -> list[tuple]:
    """Find spelling variants by comparing all word pairs. Return (word, form, root, n, n_near, form_n) rows."""
    all_counts = Counter(word for word in tokens if len(word) >= min_length)
    counts = {word: n for word, n in all_counts.items() if n >= min_count}
    neighbours = defaultdict(list)
    canonical_forms = {}
    for a, b in combinations(counts, 2):
        if within_one_edit(a, b):
            neighbours[a].append(b)
            neighbours[b].append(a)
    for word, candidates in neighbours.items():
        most_frequent = min(
            candidates, key=lambda candidate: (-counts[candidate], candidate)
        )
        if counts[most_frequent] >= min_ratio * counts[word]:
            canonical_forms[word] = most_frequent

    def find_root(word: str) -> str:
        return find_root(canonical_forms[word]) if word in canonical_forms else word

    return [
        (
            word,
            canonical_forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(canonical_forms.get(word)),
        )
        for word, n in counts.items()
    ]


def count_phrases(texts: list[tuple], max_words: int = 5) -> dict[str, Counter]:
    """Count phrases per language in (lang, text) rows. The empty phrase holds the total word count."""
    counts = defaultdict(Counter)
    for lang, text in texts:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            lang_counts = counts["und" if lang is None else lang]
            lang_counts[()] += len(words)
            for size in range(1, max_words + 1):
                lang_counts.update(zip(*(words[offset:] for offset in range(size))))
    return counts


def collocations(
    texts: list[tuple],
    min_count: int = 100,
    top_k: int = 2000,
    subsumption_pct: int = 100,
) -> list[tuple]:
    """Rank phrases by their lowest-scoring split. Return (lang, rank, phrase, a, l, r, n, score) rows."""
    result = []
    for lang, counts in count_phrases(texts).items():
        candidates = {
            phrase
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= min_count
        }
        subsumed = {
            longer[start:end]
            for longer in candidates
            for start, end in combinations(range(len(longer) + 1), 2)
            if end - start < len(longer)
            and 100 * counts[longer] >= subsumption_pct * counts[longer[start:end]]
        }
        rows = []
        for phrase in candidates - subsumed:
            splits = [
                (counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))
            ]
            scores = [
                1000 * counts[phrase] * counts[()] // math.prod(split)
                for split in splits
            ]
            split = splits[scores.index(min(scores))]
            rows.append(
                (" ".join(phrase), counts[phrase], *split, counts[()], min(scores))
            )
        rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        result += [(lang, rank, *row) for rank, row in enumerate(rows[:top_k], start=1)]
    return result


def nearest_neighbours(
    vectors: dict[int, list], query_ids: Iterable[int], k: int = 10
) -> list[tuple]:
    """Find each query's exact k nearest neighbours. Return (query_id, rank, vec_id, distance) rows."""
    result = []
    for query_id in query_ids:
        candidates = (
            (math.dist(vectors[query_id], v), i)
            for i, v in vectors.items()
            if i != query_id
        )
        ranked = enumerate(sorted(candidates)[:k], start=1)
        result += [
            (query_id, rank, vec_id, distance) for rank, (distance, vec_id) in ranked
        ]
    return result


@cache
def _steps(url: str) -> tuple[str, ...]:
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    return host.lower(), *re.sub("[0-9]+", "*", path).split("/")[1:]


def _merge_branches(label_counts: dict[str, tuple[int, int]]) -> dict[str, str]:
    """Map each branch to the branch it merges into, based on its (labelled, bad) URL counts."""
    buckets = defaultdict(list)
    for branch, (n_labelled, n_bad) in label_counts.items():
        buckets[math.floor(n_bad / n_labelled / 0.1)].append(
            (n_labelled, n_bad, branch)
        )
    candidates = sorted(map(max, buckets.values()), reverse=True)

    def has_similar_rate(n1: int, k1: int, n2: int, k2: int) -> bool:
        pooled_rate = (k1 + k2) / (n1 + n2)
        return abs(k1 / n1 - k2 / n2) <= 2.58 * math.sqrt(
            pooled_rate * (1 - pooled_rate) * (1 / n1 + 1 / n2)
        )

    return {
        branch: next(
            (
                name
                for *other_counts, name in candidates
                if has_similar_rate(*counts, *other_counts)
            ),
            branch,
        )
        for branch, counts in label_counts.items()
    }


def url_purity(training_rows: list[tuple], url: str) -> float:
    """Score a URL against the prefix tree of (url, bad) rows, building only the nodes on its path."""
    host, *segments = _steps(url)
    rows = [
        (_steps(row_url)[1:], bad)
        for row_url, bad in training_rows
        if _steps(row_url)[0] == host
    ]
    for segment in segments:
        if len(rows) < 5 or all(bad is None for _, bad in rows):
            break
        support, branches = Counter(path[0] for path, _ in rows if path), defaultdict(
            list
        )
        for path, bad in filter(lambda row: row[0], rows):
            branches[path[0] if support[path[0]] >= 5 else "*"].append((path[1:], bad))
        matched_branch = segment if segment in branches else "*"
        if matched_branch not in branches:
            break
        labels = {
            name: [b for _, b in branch_rows if b is not None]
            for name, branch_rows in branches.items()
        }
        merge_targets = _merge_branches(
            {name: (len(flags), sum(flags)) for name, flags in labels.items() if flags}
        )
        merged = [
            name
            for name in branches
            if merge_targets.get(name, name)
            == merge_targets.get(matched_branch, matched_branch)
        ]
        rows = [row for name in merged for row in branches[name]]
    labels = [bad for _, bad in rows if bad is not None]
    return (sum(labels) + 1) / (len(labels) + 2)
