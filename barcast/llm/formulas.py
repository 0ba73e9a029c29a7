"""Spark SQL string and array expressions shared by several operators."""

from barcast.functions.literals import literal, struct

# ASCII whitespace, for use inside a regex character class.
SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"
TEXT = "coalesce(text, '')"


def digest(value: str) -> str:
    """Return a 128-bit fingerprint of a string."""
    return f"substring(unhex(sha2({value}, 256)), 1, 16)"


# A document join key that handles duplicate and null ids. It is null-safe because null struct fields compare equal.
DOCUMENT_KEY = struct({"doc_id": "doc_id", "digest": digest(TEXT)})


def regex_matches(text: str, pattern: str, group: int = 0) -> str:
    """Extract all non-overlapping matches of a pattern, from left to right."""
    return f"regexp_extract_all({text}, {literal(pattern)}, {group})"


def let(body: str, /, **bindings: str) -> str:
    """Bind named values for use in `body`.

    Each value is evaluated once, however often a lambda uses it. Later bindings can reference earlier ones.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def cumulative_sums(numbers: str) -> str:
    """Return the cumulative sums of an integer array. Appending copies an array, so long ones are summed in chunks."""

    def scan(values: str, initial: str) -> str:
        return f"aggregate({values}, array({initial}), (sums, step) -> array_append(sums, element_at(sums, -1) + step))"

    return let(
        f"flatten(transform(chunks, (chunk, c) -> slice({scan('chunk', 'bases[c]')}, 2, 256)))",
        numbers=numbers,
        chunks="transform(sequence(0, shiftright(size(numbers), 8)), c -> slice(numbers, 256 * c + 1, 256))",
        bases=scan(
            "transform(chunks, chunk -> aggregate(chunk, 0, (total, step) -> total + step))",
            "0",
        ),
    )


def permute_index(index: str, size: str, key: str) -> str:
    """Map `index` through a keyed pseudorandom permutation of 0 to `size` - 1.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway), a bijection for any size that needs no lookup table.
    """
    swap_expr = let(
        "if(xxhash64(greatest(here, there), turn, seed) < 0, there, here)",
        there="pmod(shiftrightunsigned(xxhash64(turn, seed), 1) - here, modulus)",
    )
    rounds_expr = (
        f"aggregate(sequence(1, 24), bigint({index}), (here, turn) -> {swap_expr})"
    )
    return let(rounds_expr, modulus=size, seed=f"xxhash64({key})")
