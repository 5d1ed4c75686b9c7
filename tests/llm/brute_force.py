"""Brute-force reference implementations of the corpus operators."""

import hashlib
import heapq
import itertools
import math
import re
import string
from collections import Counter
from fractions import Fraction
from operator import eq, itemgetter

import xxhash

from tests.llm.corpus import words_of

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def xxhash64(*parts: bytes) -> int:
    """Reproduce Spark's ``xxhash64``, which seeds each part's hash with the previous hash."""
    digest = 42
    for part in parts:
        digest = xxhash.xxh64_intdigest(part, digest)
    return digest - (digest >> 63 << 64)


def windows(words: list[str], length: int) -> list[tuple]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def compute_shingles(text: str | None, length: int) -> frozenset:
    words = words_of((text or "").translate(ASCII_LOWERCASE_TABLE))
    return frozenset(windows(words, min(length, len(words))) if words else ())


def links(shingles: dict[int, frozenset], threshold: Fraction) -> set[tuple[int, int]]:
    """Return all pairs with Jaccard similarity of at least ``threshold``, larger ID first."""
    return {
        (b, a)
        for a, b in itertools.combinations(sorted(shingles), 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and overlap >= threshold * (len(shingles[a]) + len(shingles[b]) - overlap)
    }


def find_connected_components(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def find_removed_positions(
    texts: dict[int, str | None], length: int
) -> dict[int, set[int]]:
    seen, removed = set(), {}
    for doc_id in sorted(texts):
        ngrams = windows(words_of(texts[doc_id]), length)
        starts = [start for start, ngram in enumerate(ngrams) if ngram in seen]
        removed[doc_id] = {
            start + offset for start in starts for offset in range(length)
        }
        seen.update(ngrams)
    return removed


def compute_base_counts(text: str | None) -> dict[str, int]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigram_counts = Counter(windows(words, 3))
    starts = [
        start
        for start, trigram in enumerate(windows(words, 3))
        if trigram_counts[trigram] > 1
    ]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {start + offset for start in starts for offset in range(3)}
        ),
    }


def compute_all_counts(text: str | None) -> dict[str, int]:
    words = words_of(text)
    char_counts = Counter(text or "")
    char_classes = {
        "n_capitals": string.ascii_uppercase,
        "n_digits": string.digits,
        "n_stops": ".,;:",
        "n_exclamations": "!?",
    }
    return compute_base_counts(text) | {
        "n_distinct_words": len(set(words)),
        "n_doubled_words": sum(map(eq, words, words[1:])),
        "n_lines": sum(bool(words_of(line)) for line in (text or "").split("\n")),
        **{
            name: sum(char_counts[char] for char in chars)
            for name, chars in char_classes.items()
        },
    }


def binomial_cdf(successes: int, trials: int, probability: Fraction) -> Fraction:
    return sum(
        math.comb(trials, k) * probability**k * (1 - probability) ** (trials - k)
        for k in range(successes + 1)
    )


def compute_capped_targets(sizes: dict, weights: dict, share: float, cap: int) -> dict:
    targets, budget, uncapped = {}, share * sum(sizes.values()), set(sizes)
    while uncapped:
        scale = budget / sum(weights[source] for source in uncapped)
        over_cap = {
            source
            for source in uncapped
            if scale * weights[source] > cap * sizes[source]
        }
        if not over_cap:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets |= {source: cap * sizes[source] for source in over_cap}
        budget -= sum(cap * sizes[source] for source in over_cap)
        uncapped -= over_cap
    return targets


def allocate_sainte_lague(weights: list[int], total: int) -> list[int]:
    allocations = [0] * len(weights)
    for _ in range(total if any(weights) else 0):
        quotients = [
            Fraction(weight, 2 * allocated + 1)
            for weight, allocated in zip(weights, allocations)
        ]
        allocations[quotients.index(max(quotients))] += 1
    return allocations


def find_periodic_runs(
    words: list, min_words: int = 6, min_periods: int = 4
) -> list[tuple]:
    """Return ``(start, length, period)`` for every run by scanning the text once per period."""
    period_by_span = {}
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        for is_match, group in itertools.groupby(map(eq, words, words[period:])):
            count = len(list(group))
            if is_match and count + period >= max(min_words, min_periods * period):
                period_by_span.setdefault((start, count + period), period)
            start += count
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=itemgetter(0, 2),
    )


def collapse_periodic_runs(words: list, runs: list[tuple]) -> list:
    """Remove the words of each run that follow its first period."""
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped]


def find_min_cost_repair(turns: list[tuple[str, str | None]]) -> tuple[int, str, list]:
    """Repair ``(role, defect)`` turns; return the cost, edit script and ``(role, source)`` pairs.

    Edit sequences are searched in order of increasing cost, and roles are validated by regex only.
    """
    queue, seen = [(0, "", 0, [])], set()
    while True:
        cost, edit_script, pos, result = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in result)
        if pos == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, edit_script, result
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (pos, initials, len(edit_script)) in seen
        ):
            continue
        seen.add((pos, initials, len(edit_script)))
        edits = [("I", 5, [(role, -1)]) for role in ("user", "assistant")]
        if pos < len(turns):
            role, defect = turns[pos]
            edits.append(("D", 2, []))
            if defect in (None, "truncated"):
                options = ("K", 0, role), ("R", 1, "user"), ("R", 1, "assistant")
                edits += [
                    (edit, edit_cost + 5 * bool(defect), [(new_role, pos)])
                    for edit, edit_cost, new_role in options
                ]
        for edit, edit_cost, new_turns in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    edit_script + edit,
                    pos + (edit != "I"),
                    result + new_turns,
                ),
            )


def repair_conversation(
    rows: list[tuple[int | None, str, str]],
) -> tuple[dict, list[tuple[str, str]]]:
    """Return the report and repaired turns for a conversation's ``(turn, role, text)`` rows."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    messages, defects = [row[1:] for row in rows], []
    for pos, (role, text) in enumerate(messages):
        stripped = text.strip(" \t\n\v\f\r")
        checks = (
            not stripped,
            (role, text) in messages[:pos],
            not stripped.endswith((".", "!", "?")),
        )
        defects.append(
            next(itertools.compress(("blank", "duplicate", "truncated"), checks), None)
        )
    cost, edit_script, result = find_min_cost_repair(
        [(row[1], defect) for row, defect in zip(rows, defects)]
    )
    repaired = [
        (role, messages[source][1] if source >= 0 else "") for role, source in result
    ]
    turn_numbers = {row[0] for row in rows} - {None}
    transcript = "\n".join(f"{role}:{text}" for role, text in repaired)
    transitions = [
        prev_role[:1] + next_role[:1]
        for (prev_role, _), (next_role, _) in itertools.pairwise(messages)
    ]
    report = {
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{
            defect: defects.count(defect)
            for defect in ("blank", "duplicate", "truncated")
        },
        "illegal": sum(
            transition not in ("su", "ua", "au") for transition in transitions
        ),
        "cost": cost,
        "audit": edit_script,
        "repaired_sha256": hashlib.sha256(transcript.encode()).hexdigest(),
    }
    return report, repaired
