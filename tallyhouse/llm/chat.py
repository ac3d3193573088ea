"""Token-level formatting of chat transcripts into token ids and a loss mask.

A turn is ``<|im_start|>role<|im_sep|>text<|im_end|>``. Roles and texts are encoded separately as
ordinary text, and the three special token ids are inserted around them. As a result, no token spans
a mask boundary and content can never produce a special token id. Control strings in content are
also escaped to keep the decoded transcript unambiguous: ``<|`` becomes ``<\\|``, and an existing
``<\\|`` gains another backslash.
"""

import base64
import hashlib
import re
from collections.abc import Iterator
from itertools import chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)

from tallyhouse.llm.batches import (
    to_list_array,
    prefix_sums,
    concat_ranges,
    sanitize_text,
)
from tallyhouse.llm.frames import save
from tallyhouse.operators.joins import join_lookup

CONTROL_TOKENS = START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TURNS_PER_PART = 1_024

# Pre-tokenization pattern expected by byte-level BPE rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The tokenizer's regex engine overflows its stack on very long runs, so text is encoded in chunks.
_ENCODE_CHUNK_CHARS = 50_000
_PARTS_PER_BATCH = 256
_SUMMARY_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_tokens long, loss_tokens long"
)


def escape(text: Column) -> Column:
    """Escape any sequence that could start a control token."""
    return regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


def build_chat_encoding(ranks_data: bytes) -> tiktoken.Encoding:
    """Build a tokenizer from a rank file's contents, appending control tokens to the vocabulary."""
    fields = ranks_data.split()
    ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
    special_tokens = {
        token: i for i, token in enumerate(CONTROL_TOKENS, max(ranks.values()) + 1)
    }
    return tiktoken.Encoding(
        "chat",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def _encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    chunks = (
        text[start : start + _ENCODE_CHUNK_CHARS]
        for start in range(0, len(text), _ENCODE_CHUNK_CHARS)
    )
    return np.fromiter(
        chain.from_iterable(map(encoding.encode_ordinary, chunks)), np.int32
    )


def _build_ids_and_mask(
    parts: pa.ListArray,
    encoding: tiktoken.Encoding,
    loss_role: str,
    learn_turn_ends: bool,
) -> pa.StructArray:
    """Build token ids and the loss mask, using prefix sums to locate each turn's five segments."""
    turns = parts.flatten()
    roles = turns.field("role").to_pylist()
    texts = turns.field("text").to_pylist()
    segments = pa.array(
        [_encode(encoding, segment) for turn in zip(roles, texts) for segment in turn],
        pa.list_(pa.int32()),
    )
    lengths = np.ones((len(turns), 5), np.int64)
    lengths[:, 1::2] = segments.value_lengths().to_numpy().reshape(-1, 2)
    segment_offsets = prefix_sums(lengths.ravel())
    starts = segment_offsets[:-1].reshape(-1, 5)

    ids = np.empty(segment_offsets[-1], np.int32)
    ids[starts[:, ::2]] = [
        encoding.encode_single_token(token) for token in CONTROL_TOKENS
    ]
    ids[concat_ranges(starts[:, 1::2].ravel(), lengths[:, 1::2].ravel())] = (
        segments.values.to_numpy()
    )

    loss_starts = starts[[role == loss_role for role in roles]]
    deltas = np.zeros(len(ids) + 1, np.int8)
    deltas[loss_starts[:, 3]] += 1
    deltas[loss_starts[:, 4] + learn_turn_ends] -= 1
    part_offsets = segment_offsets[5 * prefix_sums(parts.value_lengths().to_numpy())]
    columns = [
        to_list_array(part_offsets, ids),
        to_list_array(part_offsets, deltas.cumsum()[:-1] > 0),
    ]
    return pa.StructArray.from_arrays(columns, ["ids", "loss_mask"])


def _collect_turns(df: DataFrame, sort_key: Column, part: Column) -> DataFrame:
    """Collect the escaped ``turns`` of each conversation part, ordered by ``sort_key``."""

    def escape_turn(turn: Column) -> Column:
        return struct(*(escape(turn[name]).alias(name) for name in ("role", "text")))

    sorted_turns = sort_array(
        collect_list(struct(sort_key.alias("place"), "role", "text"))
    )
    by_part = df.groupBy("conv_id", part.cast("long").alias("part"))
    return by_part.agg(transform(sorted_turns, escape_turn).alias("turns"))


def _split_conversations(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Group turns into ``(conv_id, part, turns, whole)`` rows of at most ``turns_per_part`` turns.

    Oversized conversations are found with a count that reads only the ids. They are sorted globally
    and then split, so none is concentrated in a single task, even if all its rows are identical.
    """
    text_cols = (sanitize_text(name).alias(name) for name in ("role", "text"))
    df = turns_df.select("conv_id", struct("conv_id").alias("key"), "turn", *text_cols)
    long_keys = save(
        df.groupBy("key").count().filter(col("count") > turns_per_part).select("key")
    )
    turn_order = struct(isnull("turn"), "turn")
    short_df = (
        join_lookup(df, long_keys, ["key"], "left_anti") if long_keys.size else df
    )
    whole_df = _collect_turns(short_df, turn_order, lit(0)).withColumn(
        "whole", lit(True)
    )
    if not long_keys.size:
        return whole_df
    long_df = join_lookup(df, long_keys, ["key"], "left_semi").withColumn(
        "origin", spark_partition_id()
    )
    sorted_df = long_df.orderBy("conv_id", turn_order, "role", "text", "origin")
    indexed_df = save(sorted_df.withColumn("place", monotonically_increasing_id())).rows
    split_df = _collect_turns(
        indexed_df, col("place"), expr(f"place div {turns_per_part:d}")
    )
    return whole_df.union(split_df.withColumn("whole", lit(False)))


def format_conversations(
    turns_df: DataFrame,
    ranks_file: str,
    loss_role: str = "assistant",
    learn_turn_ends: bool = False,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Tokenize ``(conv_id, turn, role, text)`` into ``(conv_id, part, whole, ids, loss_mask)``.

    The loss mask covers the text of ``loss_role`` turns, plus their end tokens if
    ``learn_turn_ends`` is set. A conversation of up to ``turns_per_part`` turns produces one row,
    flagged ``whole``. A longer one is split across rows and tasks; concatenate its ids in ``part``
    order to rebuild the transcript. Part numbers may have gaps.

    Turns are sorted ascending with nulls last, and ties are broken by role, then text. Duplicate
    rows are kept as separate turns. A null role or text is treated as empty, and rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input returns no rows.
    """
    ranks_data = Path(ranks_file).read_bytes()

    def tokenize_parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = None
        for parts in batches:
            encoding = encoding or build_chat_encoding(ranks_data)
            for start in range(0, len(parts), _PARTS_PER_BATCH):
                sub_batch = parts[start : start + _PARTS_PER_BATCH]
                yield _build_ids_and_mask(
                    sub_batch, encoding, loss_role, learn_turn_ends
                )

    tokens = arrow_udf(tokenize_parts, "ids array<int>, loss_mask array<boolean>")(
        "turns"
    )
    parts_df = _split_conversations(turns_df, turns_per_part)
    return parts_df.select("conv_id", "part", "whole", inline(F.array(tokens)))


def decode_turns(ids: np.ndarray, encoding: tiktoken.Encoding) -> list[tuple[str, str]]:
    """Decode token ids into one ``(role, text)`` pair per turn."""
    delimiters = np.flatnonzero(ids >= encoding.encode_single_token(START)).reshape(
        -1, 3
    )

    def decode_between(left: int, right: int) -> str:
        return unescape(encoding.decode(ids[left + 1 : right].tolist()))

    return [
        (decode_between(start, sep), decode_between(sep, end))
        for start, sep, end in delimiters
    ]


def decode_loss_text(
    ids: np.ndarray, mask: np.ndarray, encoding: tiktoken.Encoding
) -> str:
    """Decode the text selected by the loss mask, excluding control tokens."""
    content_mask = mask & (ids < encoding.encode_single_token(START))
    spans = np.flatnonzero(np.diff(content_mask, prepend=False, append=False)).reshape(
        -1, 2
    )
    return "".join(
        unescape(encoding.decode(ids[start:end].tolist())) for start, end in spans
    )


def audit_conversations(formatted_df: DataFrame, ranks_file: str) -> DataFrame:
    """Decode formatted conversations and summarize each with counts and SHA-256 digests.

    ``turns_sha256`` hashes the newline-terminated role and text of every turn, and ``loss_sha256``
    hashes the text selected by the loss mask. ``whole`` conversations need no shuffle. Only split
    conversations are repartitioned, because their parts must be hashed sequentially in order.
    """
    ranks_data = Path(ranks_file).read_bytes()
    column_names = [
        "conv_id",
        *(field.split()[0] for field in _SUMMARY_SCHEMA.split(", ")),
    ]

    def summarize_conversation(
        parts: Iterator[tuple], encoding: tiktoken.Encoding
    ) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = np.zeros(5, np.int64)
        for _, *arrays in parts:
            ids, mask = (array.values.to_numpy(False) for array in arrays)
            turns, loss_text = decode_turns(ids, encoding), decode_loss_text(
                ids, mask, encoding
            )
            turns_hash.update(
                "".join(f"{role}\n{text}\n" for role, text in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            transcript = encoding.decode(ids.tolist())
            counts += len(turns), len(loss_text), len(transcript), len(ids), mask.sum()
        n_turns, loss_chars, *sizes = counts.tolist()
        return (
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            *sizes,
        )

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in zip(*batch.columns))
        encoding, rows = None, []
        for conv_id, conv_parts in groupby(parts, lambda part: part[0]):
            encoding = encoding or build_chat_encoding(ranks_data)
            if len(rows) == _PARTS_PER_BATCH:
                yield pa.record_batch(
                    [pa.array(values) for values in zip(*rows)], column_names
                )
                rows = []
            rows.append((conv_id, *summarize_conversation(conv_parts, encoding)))
        if rows:
            yield pa.record_batch(
                [pa.array(values) for values in zip(*rows)], column_names
            )

    split_df = formatted_df.filter(~col("whole")).repartition("conv_id")
    schema = f"conv_id {dict(formatted_df.dtypes)['conv_id']}, {_SUMMARY_SCHEMA}"
    whole_audit_df, split_audit_df = (
        parts_df.select("conv_id", "ids", "loss_mask").mapInArrow(
            audit_partition, schema
        )
        for parts_df in (
            formatted_df.filter("whole"),
            split_df.sortWithinPartitions("conv_id", "part"),
        )
    )
    return whole_audit_df.union(split_audit_df)
