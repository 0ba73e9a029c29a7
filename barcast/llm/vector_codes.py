"""Product quantization that compresses vectors to one byte per subvector, using exact integer arithmetic.

Integer sums are order-independent, so codebooks and codes are deterministic across partitionings and retries.
"""

import hashlib
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col

from barcast.functions.numeric import all_finite
from barcast.llm.kernels.equal_average import CodebookSearch, as_matrix, entry_totals
from barcast.llm.rows import nest_row, unnest_row
from barcast.operators.frames import project


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Centroids in `entries`, indexed by (subvector, centroid, component), with x quantized to floor(`scale` * x)."""

    entries: np.ndarray
    scale: int

    @property
    def dimension(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    @property
    def sha256(self) -> str:
        """Checksum to store alongside codes, which are only valid with the codebooks that produced them."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()


def fit_codebooks(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> Codebooks:
    """Split `embedding` into `parts` equal contiguous subvectors and fit a k-means codebook for each, on all rows.

    Centroids are initialized from the `entries` vectors with the smallest `vec_id`. Each round assigns every
    subvector to its nearest centroid (lowest index on ties) and updates each non-empty cluster's centroid to its
    floored mean. A round takes one scan, and only codebook-sized partial aggregates are shuffled or collected.

    Vectors that are null, empty or have a null or non-finite component are ignored, as are those whose length differs
    from the most common one, which must be a multiple of `parts`. Fewer vectors than `entries` yield fewer centroids,
    and empty input yields none. Null ids sort last, ties on id are broken by vector, and duplicate rows all count.
    """
    if parts < 1 or not 1 <= entries <= 256:
        raise ValueError(
            "there must be at least one part, and 1 to 256 entries so that an index fits a byte"
        )
    valid_df = vectors.select("vec_id", "embedding").filter(
        f"size(embedding) > 0 AND {all_finite('embedding')}"
    )
    dimension = project(valid_df, "mode(size(embedding), true)").first()[0]
    if dimension is None:
        return Codebooks(np.zeros((parts, 0, 0), np.int64), scale)
    if dimension % parts:
        raise ValueError(
            f"{dimension} components cannot be cut into {parts} equal parts"
        )
    quantized_df = project(
        valid_df.filter(f"size(embedding) = {dimension}"),
        "vec_id",
        point=_quantize_embedding(dimension, scale),
    )
    seeds = (
        quantized_df.orderBy(asc_nulls_last("vec_id"), "point").limit(entries).collect()
    )
    centroids = (
        np.array([row.point for row in seeds], np.int64)
        .reshape(len(seeds), parts, -1)
        .swapaxes(0, 1)
    )
    for _ in range(rounds):
        centroids = _update_centroids(quantized_df.select("point"), centroids)
    return Codebooks(centroids, scale)


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add `code` (a one-byte nearest-centroid index per subvector) and `error` (squared distance in quantized space).

    Ties go to the lower index. Rows whose vector is null or has a null or non-finite component are dropped. A vector
    that is empty or does not match the codebooks' dimension gets a null code and error. A component large enough to
    overflow a 64-bit distance raises an error. Duplicate rows are retained, and empty input yields empty output.
    Other columns are preserved unless an output column has the same name.
    """
    centroids = codebooks.entries
    dimension = codebooks.dimension

    @arrow_udf("code binary, error bigint")
    def encode(points: pa.Array) -> pa.Array:
        codes, errors = np.full((2, len(points)), None)
        if points.null_count < len(points):
            valid_mask = points.is_valid().to_numpy(zero_copy_only=False)
            indices, distances = CodebookSearch(centroids).nearest(
                as_matrix(points, dimension)
            )
            codes[valid_mask] = np.fromiter(
                map(bytes, indices.astype(np.uint8)), object
            )
            errors[valid_mask] = distances.sum(axis=1)
        columns = [pa.array(codes, pa.binary()), pa.array(errors, pa.int64())]
        return pa.StructArray.from_arrays(columns, ["code", "error"])

    dimension_matches = f"size(embedding) = {dimension}" if dimension else "false"
    point_expr = f"IF({dimension_matches}, {_quantize_embedding(dimension, codebooks.scale)}, NULL)"
    nested_df = nest_row(vectors.filter(all_finite("embedding")), point=point_expr)
    return unnest_row(
        nested_df.select("row", encode("point").alias("coded")),
        code="coded.code",
        error="coded.error",
    )


def decode_vectors(encoded_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Reconstruct `embedding` from `code`, using the midpoints of its centroids' quantization bins.

    A null code yields a null vector. Empty input yields empty output, and other columns are preserved.
    """
    centroids = ((codebooks.entries + 0.5) / codebooks.scale).astype(np.float32)

    @arrow_udf("array<float>")
    def decode(codes: pa.Array) -> pa.Array:
        subvector_indices = np.arange(len(centroids))
        vectors = [
            code and centroids[subvector_indices, list(code)].ravel()
            for code in codes.to_pylist()
        ]
        return pa.array(vectors, pa.list_(pa.float32()))

    return unnest_row(
        nest_row(encoded_df).select("row", decode("row.code").alias("decoded")),
        embedding="decoded",
    )


def write_codebooks(spark: SparkSession, codebooks: Codebooks, path: str) -> None:
    """Write codebooks to a new directory so that later jobs can decode codes or encode more vectors consistently."""
    entries = codebooks.entries
    row = {
        "scale": codebooks.scale,
        "shape": entries.shape,
        "entries": entries.ravel(),
        "sha256": codebooks.sha256,
    }
    spark.createDataFrame(pa.Table.from_pylist([row])).write.parquet(path)


def read_codebooks(spark: SparkSession, path: str) -> Codebooks:
    """Read codebooks saved by `write_codebooks`, raising `ValueError` on a checksum mismatch."""
    (row,) = spark.read.parquet(path).take(2)
    codebooks = Codebooks(np.array(row.entries, np.int64).reshape(row.shape), row.scale)
    if codebooks.sha256 != row.sha256:
        raise ValueError(f"the codebooks in {path} do not match their digest")
    return codebooks


def _quantize_embedding(dimension: int, scale: int) -> str:
    limit = math.isqrt(2**63 - 1) // (2 * max(dimension, 1)) - 1
    overflow_error = f"raise_error(concat('the component ', x, ' is too large for 64-bit distances at scale {scale}'))"
    return f"transform(embedding, x -> IF(abs({scale}D * x) <= {limit}, floor({scale}D * x), {overflow_error}))"


def _update_centroids(points: DataFrame, books: np.ndarray) -> np.ndarray:
    partial_totals = points.mapInArrow(
        partial(entry_totals, books=books), "cell bigint, total bigint"
    )
    totals = np.zeros((*books.shape[:2], books.shape[2] + 1), object)
    for flat_index, total in (
        partial_totals.groupBy("cell")
        .agg(F.sum(col("total").cast("decimal(38, 0)")))
        .collect()
    ):
        totals.flat[flat_index] = int(total)
    sums = totals[:, :, :-1]
    counts = totals[:, :, -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), books).astype(np.int64)
