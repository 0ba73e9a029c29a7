"""What the corpus operators compute, in plain Python and with no regard for scale."""

import hashlib
import heapq
import re
from collections import Counter
from itertools import combinations

import numpy as np

SPACE = " \t\n\x0b\x0c\r"
# The shapes of secrets: kind, pattern, the group that is the secret, and its least length.
SECRET_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def words(text: str | None) -> list[str]:
    return re.findall(f"[^{SPACE}]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    bins = []
    for size in sorted(sizes, reverse=True):
        if fitting := [
            contents for contents in bins if sum(contents) + size <= capacity
        ]:
            max(fitting, key=sum).append(size)
        else:
            bins.append([size])
    return bins


def best_fit_loads(sizes: list[int], capacity: int) -> list[int]:
    return list(map(sum, best_fit(sizes, capacity)))


def fewest_bins(sizes: list[int], capacity: int) -> int:
    packings = {()}
    for size in sizes:
        packings = {
            tuple(sorted((*loads[:at], load + size, *loads[at + 1 :])))
            for loads in packings
            for at, load in enumerate((*loads, 0))
            if load + size <= capacity
        }
    return min(map(len, packings))


def edit_distance(a: list, b: list) -> int:
    others, steps = np.array(b), np.arange(len(b) + 1)
    row = steps
    for item in a:
        row = np.r_[row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (others != item))]
        row = np.minimum.accumulate(row - steps) + steps
    return row[-1]


def near_copy_pairs(texts: dict[int, str | None]) -> list[tuple[int, int]]:
    """All pairs within a fifth of the longer's words. A word that only one text has is an edit, which spares most."""
    split = {key: words((text or "").lower()) or [""] for key, text in texts.items()}
    bags = {key: Counter(own) for key, own in split.items()}
    return [
        (a, b)
        for a, b in combinations(sorted(texts, key=lambda key: len(split[key])), 2)
        if 5 * len(split[a]) >= 4 * len(split[b])
        and 5 * (bags[b] - bags[a]).total() <= len(split[b])
        and (
            split[a] == split[b]
            or 5 * edit_distance(split[a], split[b]) <= len(split[b])
        )
    ]


def near_copy_classes(texts: dict[int, str | None]) -> dict[int, int]:
    classes = {key: key for key in texts}
    for pair in near_copy_pairs(texts):
        low, high = sorted(classes[key] for key in pair)
        classes = {
            key: low if label == high else label for key, label in classes.items()
        }
    return classes


def mix_targets(sizes: dict, weights: dict, share: float = 1.0) -> dict:
    targets, left, free = (
        dict.fromkeys(sizes, 0.0),
        share * sum(sizes.values()),
        {s for s in sizes if weights.get(s)},
    )
    while free:
        targets |= {
            source: left * weights[source] / sum(weights[s] for s in free)
            for source in free
        }
        full = {
            source: 3.0 * sizes[source]
            for source in free
            if targets[source] > 3 * sizes[source]
        }
        if not full:
            break
        targets, left, free = (
            targets | full,
            left - sum(full.values()),
            free - full.keys(),
        )
    return targets


def base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, least) in enumerate(SECRET_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= least
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def quality_counts(text: str | None) -> dict:
    found = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
    seen = Counter(windows)
    repeated = len(
        {
            i + shift
            for i, window in enumerate(windows)
            if seen[window] > 1
            for shift in range(8)
        }
    )
    return {
        "n_words": len(found),
        "word_chars": sum(map(len, found)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated,
        "base_failed": len(found) < 20 or 100 * repeated > 30 * len(found),
    }


def cheapest_repair(
    rows: list[tuple], rerole=1, delete=2, insert=5, truncated=5
) -> tuple[int, str, list]:
    """The least (cost, audit, turns) for rows of (role, text, fault), by trying edit sequences in that order."""
    queue, done = [(0, "", 0, [])], set()
    while True:
        cost, audit, n, turns = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in turns)
        if (n, initials[-1:], len(audit)) in done or not re.fullmatch(
            "s?(ua)*u?", initials
        ):
            continue
        done.add((n, initials[-1:], len(audit)))
        if n == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, turns
        steps = [(insert, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if n < len(rows):
            own, text, fault = rows[n]
            steps.append((delete, "D", 1, []))
            if fault in (None, "truncated"):
                extra = truncated if fault else 0
                steps.append((extra, "K", 1, [(own, text)]))
                steps += [
                    (rerole + extra, "R", 1, [(role, text)])
                    for role in ("user", "assistant")
                ]
        for more, letter, used, added in steps:
            heapq.heappush(
                queue, (cost + more, audit + letter, n + used, turns + added)
            )


def repair(turns: list[tuple], **costs: int) -> tuple[tuple, list]:
    """The report and the repaired turns for one conversation's rows of (turn, role, text)."""
    filled = [
        (turn, *(" " if value is None else value for value in rest))
        for turn, *rest in turns
    ]
    rows = []
    for _, role, text in sorted(
        filled, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
    ):
        faults = {
            "blank": not words(text),
            "duplicate": any(row[:2] == (role, text) for row in rows),
            "truncated": text.rstrip(SPACE)[-1:] not in ".!?",
        }
        rows.append(
            (role, text, next((name for name, holds in faults.items() if holds), None))
        )
    numbers, faults = {turn for turn, _, _ in turns} - {None}, Counter(
        fault for _, _, fault in rows
    )
    cost, audit, repaired = cheapest_repair(rows, **costs)
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(faults[name] for name in ("blank", "duplicate", "truncated")),
        sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au")
            for a, b in zip(rows, rows[1:])
        ),
        cost,
        audit,
        sha256("\n".join(f"{role}:{text}" for role, text in repaired)),
    ), repaired


def nearest_entries(
    points: np.ndarray, books: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distances = ((points.reshape(len(points), len(books), 1, -1) - books) ** 2).sum(
        axis=3
    )
    return distances.argmin(axis=2), distances.min(axis=2)


def fitted_codebooks(
    points: np.ndarray, parts: int, entries: int, rounds: int
) -> np.ndarray:
    cut = points.reshape(len(points), parts, -1)
    books = cut[:entries].swapaxes(0, 1).copy()
    for _ in range(rounds):
        chosen = nearest_entries(points, books)[0]
        for part, entry in np.ndindex(books.shape[:2]):
            if len(members := cut[chosen[:, part] == entry, part]):
                books[part, entry] = members.sum(axis=0) // len(members)
    return books
