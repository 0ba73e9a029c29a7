"""Minimum-cost edits that make a conversation's roles alternate, solved as a shortest path in a layered graph.

Each path weight is packed into one integer. The high bits hold the cost, and a fixed number of low octal digits
encode the audit string, left-aligned and zero-padded. Minimizing the weight therefore minimizes the cost and breaks
ties by the audit string's ASCII order, using only integer comparisons.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa

# States track the last role in the repaired conversation. Only EMPTY and ASSISTANT can transition to CLOSED.
EMPTY, SYSTEM, USER, ASSISTANT, CLOSED = range(5)
_NEXT_ROLE = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLE_INITIALS = {SYSTEM: "s", USER: "u", ASSISTANT: "a"}

# Symbols for a forced deletion and the end of a conversation. Other rows use their role's initial ('o' for an
# unknown role), uppercased if the row is truncated.
MUST_GO, END = "x", "$"

# Audit letters in ASCII order, and the octal digits that encode them.
_LETTERS, _DIGITS = "DIKR", "1234"
_DELETE, _INSERT, _KEEP, _REROLE = _DIGITS

# An edge is (source, target, cost, digits). Within a layer, the digits of edges from one source are prefix-free.
Layer = Sequence[tuple[int, int, int, str]]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a row is free; `truncated` is the penalty for retaining a truncated row."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert - 1, self.truncated) < 0:
            raise ValueError(
                "costs must not be negative, and an insertion must cost something"
            )


def build_row_layers(costs: EditCosts) -> dict[str, Layer]:
    """Build the transition layer for each row symbol.

    Each edge is up to two insertions followed by the row's own edit. A third insertion would only revisit a state.
    """

    def get_transitions(symbol: str, state: int) -> Iterator[tuple[int, int, str]]:
        if symbol == END:
            yield from [(CLOSED, 0, "0")] if state in (EMPTY, ASSISTANT) else []
            return
        yield state, costs.delete, _DELETE
        if symbol != MUST_GO:
            penalty = costs.truncated if symbol.isupper() else 0
            yield _NEXT_ROLE[state], costs.rerole + penalty, _REROLE
            for target in (SYSTEM, USER) if state == EMPTY else (_NEXT_ROLE[state],):
                if _ROLE_INITIALS[target] == symbol.lower():
                    yield target, penalty, _KEEP

    return {
        symbol: [
            (source, target, n * costs.insert + cost, n * _INSERT + digit)
            for source in _NEXT_ROLE
            for n, state in enumerate(
                [source, _NEXT_ROLE[source], _NEXT_ROLE[_NEXT_ROLE[source]]]
            )
            for target, cost, digit in get_transitions(symbol, state)
        ]
        for symbol in f"suaoSUAO{MUST_GO}{END}"
    }


def find_shortest_paths(
    layers: Sequence[Layer], end_state: int
) -> dict[int, tuple[int, str]]:
    """Map each state that can reach `end_state` to the cost and zero-padded audit digits of its shortest path."""
    n_digits = sum(max(len(edge[3]) for edge in layer) for layer in layers)
    audit_bits = 3 * n_digits
    audit_mask = (1 << audit_bits) - 1
    weights = {end_state: 0}
    for layer in reversed(layers):
        next_weights, weights = weights, {}
        for source, target, cost, digits in layer:
            if (suffix_weight := next_weights.get(target)) is not None:
                audit = (
                    int(digits, 8) << audit_bits | suffix_weight & audit_mask
                ) >> 3 * len(digits)
                weight = ((suffix_weight >> audit_bits) + cost) << audit_bits | audit
                weights[source] = min(weight, weights.get(source, weight))
    return {
        state: (weight >> audit_bits, f"{weight & audit_mask:0{n_digits}o}")
        for state, weight in weights.items()
    }


def contract_layers(layers: Sequence[Layer]) -> Layer:
    """Contract consecutive layers into one equivalent layer.

    The audit strings are prefix-free, so each can be replaced by its single-digit rank without changing the order.
    """
    paths = {
        end: find_shortest_paths(layers, end)
        for end in {edge[1] for edge in layers[-1]}
    }
    edges = []
    for source in _NEXT_ROLE:
        ranked = sorted(
            (best[source][1], best[source][0], end)
            for end, best in paths.items()
            if source in best
        )
        edges += [
            (source, end, cost, str(rank))
            for rank, (_, cost, end) in enumerate(ranked, 1)
        ]
    return edges


def find_boundary_states(
    layers: Sequence[Layer], start_state: int, end_state: int
) -> list[tuple[int, int]]:
    """Return each contracted layer's entry and exit states on the shortest path from `start_state` to `end_state`."""
    states = [start_state]
    for layer, digit in zip(
        layers, find_shortest_paths(layers, end_state)[start_state][1]
    ):
        states.append(
            next(
                target
                for source, target, _, rank in layer
                if (source, rank) == (states[-1], digit)
            )
        )
    return list(zip(states, states[1:]))


def find_min_cost_edits(
    layers: Sequence[Layer], start_state: int, end_state: int
) -> dict:
    """Return the `cost`, `audit` and repaired `turns` of the minimum-cost edit sequence for the row layers.

    Each turn has a source `row` to copy, a new `role`, or both.
    """
    cost, digits = find_shortest_paths(layers, end_state)[start_state]
    audit = digits.rstrip("0").translate(str.maketrans(_DIGITS, _LETTERS))
    turns, row = [], 0
    # Roles alternate backward from the end, so the parity of the remaining turn count determines the role.
    remaining_turns = len(audit) - audit.count("D") + (end_state == USER)
    for op in audit:
        if op != "D":
            remaining_turns -= 1
            role = "user" if remaining_turns % 2 else "assistant"
            turns.append(
                {"row": None if op == "I" else row, "role": None if op == "K" else role}
            )
        row += op != "I"
    return {"cost": cost, "audit": audit, "turns": turns}


def fold_reports(
    batches: Iterator[pa.RecordBatch], counts: Sequence[str], schema: pa.Schema
) -> Iterator:
    """Aggregate sorted segments into one report per conversation, streaming one batch at a time.

    Sums the `counts` columns, concatenates the audit strings and hashes the transcripts.
    """

    def build_report(conv_id: object, segments: Iterator[dict]) -> dict:
        totals, audits, digest, separator = (
            dict.fromkeys(counts, 0),
            [],
            hashlib.sha256(),
            b"",
        )
        for segment in segments:
            totals = {name: total + segment[name] for name, total in totals.items()}
            audits.append(segment["audit"])
            if segment["transcript"]:
                digest.update(separator + segment["transcript"])
                separator = b"\n"
        return {
            "conv_id": conv_id,
            **totals,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }

    conversations = groupby(
        chain.from_iterable(batch.to_pylist() for batch in batches),
        itemgetter("conv_id"),
    )
    for reports in batched(
        (build_report(*conversation) for conversation in conversations), 4096
    ):
        yield pa.RecordBatch.from_pylist(reports, schema)
