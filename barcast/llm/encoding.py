"""Encode document text as token ids."""

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from barcast.llm.kernels.tokens import ID_TYPE, IdEncoder, get_worker_cached

_BATCH_BYTES = 2**22


def encode_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    by_word: bool = False,
    keep_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize documents, returning `keep_columns` and `encoded` (token ids, then `eos_id`, as little-endian uint32).

    `tokenizer_file` is a JSON file from the tokenizers library. If the tokenizer drops whitespace and so encodes each
    word independently, set `by_word` to run several times faster. A null or empty text is encoded as just `eos_id`.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"arguments": (tokenizer_json, by_word)}
    )
    eos_bytes = np.array(eos_id, ID_TYPE).tobytes()

    @arrow_udf("binary")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = get_worker_cached(encoder_broadcast, IdEncoder)
        # Token ids take more memory than the source text, so return them in small batches.
        for texts in batches:
            batch_size = max(1, len(texts) * _BATCH_BYTES // max(texts.nbytes, 1))
            for start in range(0, len(texts), batch_size):
                yield pc.binary_join_element_wise(
                    encoder.encode(texts.slice(start, batch_size)), eos_bytes, b""
                )

    return docs.select(*keep_columns, tokenize("text").alias("encoded"))
