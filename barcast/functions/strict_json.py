"""JSON parsing without type coercion: "16" is not an integer and 4711 is not a string.

Spark's parser coerces values to the declared type, so fields are first read as variants and cast only when
their JSON type matches.
"""

from collections.abc import Iterable

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# The predicate that a variant's schema must satisfy for each target Spark type.
_TYPE_PREDICATES = {
    "string": "= 'STRING'",
    "boolean": "= 'BOOLEAN'",
    "int": "= 'BIGINT'",
    "double": "RLIKE '^(BIGINT|DOUBLE|DECIMAL)'",
    "array<string>": "IN ('ARRAY<STRING>', 'ARRAY<VOID>')",
}


def parse_object(text: str, keys: Iterable[str]) -> str:
    """Parse the top-level `keys` into a struct of variants, returning null unless the text is exactly one JSON object.

    Spark's parser ignores content after the first value, so the text is wrapped in an array and followed by a sentinel.
    The sentinel holds the text's own digest, which the text cannot contain, so finding it proves all input was parsed.
    """
    fields = ", ".join(f"`{key}`: variant" for key in keys)
    sentinel = f"sha2({text}, 256)"
    wrapped = f"""concat('[', {text}, ',{{"_seal":"', {sentinel}, '"}}]')"""
    parsed = f"from_json({wrapped}, 'array<struct<{fields}, _seal: string>>', {_STRICT_JSON_OPTIONS})"
    return f"transform(array({parsed}), pair -> IF(size(pair) = 2 AND get(pair, 1)._seal = {sentinel}, pair[0], NULL))[0]"


def cast_variant(value: str, data_type: str) -> str:
    """Cast a variant to `data_type`, returning null if it is missing, null or of a different JSON type."""
    converted = f"try_variant_get({value}, '$', '{data_type}')"
    type_matches = f"schema_of_variant({value}) {_TYPE_PREDICATES[data_type]}"
    if data_type.startswith("array"):
        type_matches += f" AND forall({converted}, item -> item IS NOT NULL)"
    return f"IF({type_matches}, {converted}, NULL)"


def is_absent(value: str) -> str:
    """Check whether the key is missing or its value is JSON null."""
    return f"({value} IS NULL OR is_variant_null({value}))"
