"""SentencePiece encoding with a lookup table of distinct chunks, and decoding.

SentencePiece marks every space, and the start of the text, with ``▁``. If no piece has that marker
after another character, no piece crosses the start of a run of markers. A text can then be split
into chunks, each a word with its leading markers, that are encoded independently.

Spark counts chunks across the corpus and encodes each frequent one once. The resulting table is
bounded in size and broadcast, so token IDs are joined back by position without shuffling any text.
Rare chunks missing from the table are encoded locally, once per batch.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, floor, log2
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.batches import (
    ID_LISTS,
    MEGABYTE,
    to_list_array,
    to_string_array,
    split_batch,
    encode_distinct,
    map_texts,
    get_utf8_buffers,
    sanitize_text,
)
from tallyhouse.llm.frames import save, with_struct_fields

MAX_CHUNK_TABLE_ROWS = 500_000

_SPACE_MARKER = "▁"
_MAX_CACHED_CHUNK_LENGTH = 48
# Splitting and encoding a batch uses about 20x its text size in memory, outside the JVM heap.
_BATCH_BYTES = 2 * MEGABYTE
_MAX_PENDING_COUNTS = 400_000
_PROBE_TEXTS = [
    "",
    " ",
    "a b",
    "  a   b  ",
    "a\t b\n c ",
    f"a{_SPACE_MARKER} b",
    "a  b",
]


def split_chunks(texts: pa.Array) -> pa.ListArray:
    """Split texts before each run of spaces. Every chunk, even the first, starts with a space."""
    prefixed = pc.binary_join_element_wise(
        "", pc.replace_substring(texts, _SPACE_MARKER, " "), " "
    )
    text_offsets, data = get_utf8_buffers(
        pc.if_else(pc.equal(texts, ""), texts, prefixed)
    )
    is_space = data == ord(" ")
    is_chunk_start = np.append(is_space, True)
    is_chunk_start[1:] &= ~is_space
    is_chunk_start[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_chunk_start)
    return to_list_array(
        np.searchsorted(chunk_offsets, text_offsets),
        to_string_array(chunk_offsets, data),
    )


class _ChunkEncoder:
    """Encodes chunks as token IDs. SentencePiece adds the first marker of each chunk itself."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model, num_threads=1)
        self._last_space = self.processor.encode("a ")[
            len(self.processor.encode("a")) :
        ]

    def __call__(self, chunks: pa.Array) -> pa.ListArray:
        words = pc.utf8_slice_codeunits(chunks, 1).to_numpy(False).tolist()
        encoded = zip(words, self.processor.encode(words) if words else ())
        return pa.array(
            [ids if word else self._last_space for word, ids in encoded], ID_LISTS
        )


def _load_validated_model(model_file: str) -> bytes:
    model = Path(model_file).read_bytes()
    encoder = _ChunkEncoder(model)
    pieces = encoder.processor.id_to_piece(
        list(range(encoder.processor.get_piece_size()))
    )
    chunked_ids = encode_distinct(
        split_chunks(pa.array(_PROBE_TEXTS)), encoder
    ).to_pylist()
    crosses_word_boundary = any(
        _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces
    )
    if crosses_word_boundary or chunked_ids != encoder.processor.encode(_PROBE_TEXTS):
        raise ValueError(f"{model_file} does not segment marked words independently.")
    return model


def _merge_counts(partial_counts: list[pa.RecordBatch]) -> pa.RecordBatch:
    chunks, counts = pa.concat_batches(partial_counts).columns
    dict_encoded = chunks.dictionary_encode()
    totals = np.bincount(dict_encoded.indices.to_numpy(), counts.to_numpy()).astype(
        np.int64
    )
    return pa.record_batch([dict_encoded.dictionary, totals], ["text", "uses"])


def _count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count short chunks, pre-aggregating across batches to shuffle fewer rows."""
    pending = []
    for batch in batches:
        for texts in split_batch(batch["text"], _BATCH_BYTES):
            chunks, counts = pc.value_counts(split_chunks(texts).values).flatten()
            is_short = pc.less_equal(pc.binary_length(chunks), _MAX_CACHED_CHUNK_LENGTH)
            pending.append(
                pa.record_batch([chunks, counts], ["text", "uses"]).filter(is_short)
            )
            if sum(map(len, pending)) >= _MAX_PENDING_COUNTS:
                yield _merge_counts(pending)
                pending.clear()
    if pending:
        yield _merge_counts(pending)
    pa.default_memory_pool().release_unused()


def build_chunk_table(docs: DataFrame, model: bytes, max_table_rows: int) -> DataFrame:
    """Encode the most frequent short chunks into at most ``max_table_rows`` (chunk, ids) rows."""
    texts = docs.select(sanitize_text().alias("text"))
    partial_counts = texts.mapInArrow(_count_chunks, "text string, uses long")
    chunk_counts = (
        partial_counts.groupBy("text")
        .agg(F.sum("uses").alias("uses"))
        .filter(col("uses") > 1)
    )
    # Bucket frequencies on a log scale so the cutoff can be found from a few hundred counts.
    bucketed = save(
        chunk_counts.select("text", floor(4 * log2("uses")).alias("grade"))
    ).rows
    bucket_sizes = sorted(bucketed.groupBy("grade").count().collect(), reverse=True)
    totals = np.cumsum([size for _, size in bucket_sizes])
    top_buckets = [
        bucket
        for (bucket, _), total in zip(bucket_sizes, totals)
        if total <= max_table_rows
    ]
    ids = map_texts(lambda: _ChunkEncoder(model), "array<int>", _BATCH_BYTES)
    return (
        bucketed.filter(col("grade").isin(top_buckets))
        .select("text", ids)
        .toDF("chunk", "ids")
    )


def _decode_batch(ids: pa.Array, processor: SentencePieceProcessor) -> pa.Array:
    rows = (row.values.to_numpy().tolist() if row.is_valid else None for row in ids)
    return pa.array(
        [None if row is None else processor.decode(row) for row in rows], pa.string()
    )


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    max_table_rows: int = MAX_CHUNK_TABLE_ROWS,
    also_decode: bool = False,
) -> DataFrame:
    """Add ``ids``, the SentencePiece token IDs of ``text``, without BOS or EOS tokens.

    ``also_decode`` adds the decoded text as ``decoded``, avoiding the second Python process per
    task that a later ``decode_pieces`` would need. ``max_table_rows`` limits the broadcast size and
    does not affect results. Models whose pieces can cross a space marker are rejected.

    Null or empty text produces no tokens. Duplicate rows are preserved, empty input gives empty
    output, and existing columns with the output names are overwritten.
    """
    model = _load_validated_model(model_file)
    table = docs.sparkSession.sparkContext.broadcast(
        build_chunk_table(docs, model, max_table_rows).toArrow()
    )

    def make_encoder():
        chunk_encoder = _ChunkEncoder(model)
        cached_chunks = table.value["chunk"].cast(pa.string())
        cached_ids = table.value["ids"]

        def encode_chunks(chunks: pa.Array) -> pa.ListArray:
            # Hash the batch's distinct chunks so the larger lookup table is only scanned.
            positions = pc.index_in(cached_chunks, chunks)
            hits = positions.drop_null().to_numpy()
            misses = np.delete(np.arange(len(chunks)), hits)
            hit_ids = cached_ids.filter(positions.is_valid()).cast(ID_LISTS).chunks
            ids = pa.concat_arrays([*hit_ids, chunk_encoder(chunks.take(misses))])
            return ids.take(np.argsort(np.concatenate([hits, misses])))

        def encode(texts: pa.Array) -> pa.Array:
            fields = {"ids": encode_distinct(split_chunks(texts), encode_chunks)}
            if also_decode:
                fields["decoded"] = _decode_batch(
                    fields["ids"], chunk_encoder.processor
                )
            return pa.record_batch(fields).to_struct_array()

        return encode

    result_type = "ids array<int>, decoded string" if also_decode else "ids array<int>"
    return with_struct_fields(docs, map_texts(make_encoder, result_type, _BATCH_BYTES))


def decode_pieces(ids: Column, model_file: str) -> Column:
    """Decode SentencePiece token IDs to text. Null input returns null."""
    model = Path(model_file).read_bytes()

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model, num_threads=1)
        return (_decode_batch(batch, processor) for batch in batches)

    return arrow_udf(decode, "string")(ids)
