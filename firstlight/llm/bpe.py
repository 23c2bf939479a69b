"""Encode text as byte-level BPE tokens and decode it again, without a shuffle.

Token IDs match the `tokenizers` library: no special tokens are added, but any that appear literally
in the text are mapped to their IDs. Null text is treated as empty and yields no tokens. Each input
row produces one output row regardless of its `doc_id`; other columns are ignored. Documents are
encoded whole, in batches of about a megabyte. Only the vocabulary is broadcast.
"""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstlight.llm.bpe_codec import ID_TYPE, Codec, pack_token_ids, read_vocabulary
from firstlight.llm.buffers import iter_bounded_slices, flatten_to_bytes
from firstlight.llm.corpus import BATCH_BYTES, limit_arrow_batch_size, select_texts

# A batch's last document can push it over the size limit; leave room so it still fits in one chunk.
_MAX_CHUNK_SIZE = 2 * BATCH_BYTES


def get_tokenizer_path(
    filename: str = "byte_bpe_50k.json", directory: str | None = None
) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("name the tokenizer's folder, or set TOKENIZER_DIR")
    return Path(directory, filename)


def encode(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Encode each (`doc_id`, `text`) row as (`doc_id`, `token_ids`)."""

    def encode_chunk(codec: Codec, texts: pa.Array) -> list[pa.Array]:
        data, offsets = flatten_to_bytes(codec.encode(texts))
        return [pa.ListArray.from_arrays(offsets // ID_TYPE.itemsize, data.view("<i4"))]

    return _convert(
        _replace_invalid_utf8(docs),
        tokenizer_path,
        encode_chunk,
        {"token_ids": "array<int>"},
    )


def decode(encoded: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Decode each (`doc_id`, `token_ids`) row to (`doc_id`, `text`), skipping null token IDs."""

    def decode_chunk(codec: Codec, id_lists: pa.Array) -> list[pa.Array]:
        return [
            codec.decode(
                pack_token_ids(id_lists.flatten().to_numpy(), _get_offsets(id_lists))
            )
        ]

    token_ids = F.coalesce(
        F.array_compact(F.col("token_ids").cast("array<int>")), F.array()
    )
    tokens_df = encoded.select("doc_id", token_ids.alias("token_ids"))
    return _convert(tokens_df, tokenizer_path, decode_chunk, {"text": "string"})


def round_trip(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Encode and decode in one pass, returning (`doc_id`, `n_tokens`, `packed_ids`, `decoded`).

    `packed_ids` holds the token IDs as little-endian unsigned 32-bit integers, the format training
    data loaders expect. `decoded` is the text decoded from those IDs.
    """

    def round_trip_chunk(codec: Codec, texts: pa.Array) -> list[pa.Array]:
        packed = codec.encode(texts)
        token_counts = pa.array(np.diff(_get_offsets(packed)) // ID_TYPE.itemsize)
        return [token_counts, packed.cast(pa.binary()), codec.decode(packed)]

    output_fields = {"n_tokens": "long", "packed_ids": "binary", "decoded": "string"}
    return _convert(
        _replace_invalid_utf8(docs), tokenizer_path, round_trip_chunk, output_fields
    )


def _replace_invalid_utf8(docs: DataFrame) -> DataFrame:
    """Replace invalid UTF-8 sequences with U+FFFD."""
    return select_texts(docs).withColumn("text", F.make_valid_utf8("text"))


def _get_offsets(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return np.r_[0, np.cumsum(column.value_lengths().to_numpy(), dtype=np.int64)]
    return flatten_to_bytes(column)[1]


def _convert(
    df: DataFrame,
    tokenizer_path: str | Path,
    convert_chunk: Callable[[Codec, pa.Array], list[pa.Array]],
    output_fields: dict[str, str],
) -> DataFrame:
    """Pass through the first column of `df` (`doc_id`) and convert the second to `output_fields`."""
    limit_arrow_batch_size(df.sparkSession)
    vocabulary = df.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_path))
    fields = {"doc_id": df.dtypes[0][1], **output_fields}

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = None
        for batch in batches:
            codec = codec or Codec(**vocabulary.value)
            doc_ids, values = batch.columns
            for chunk in iter_bounded_slices(_get_offsets(values), _MAX_CHUNK_SIZE):
                yield pa.record_batch(
                    [doc_ids[chunk], *convert_chunk(codec, values[chunk])],
                    names=list(fields),
                )
                # Arrow's memory pool would otherwise retain freed buffers for the worker's lifetime.
                pa.default_memory_pool().release_unused()

    return df.mapInArrow(convert_batches, ", ".join(map(" ".join, fields.items())))
