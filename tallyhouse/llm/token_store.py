"""Token IDs stored as raw binary shards, with constant-time lookup by document key.

A store is a directory with the following layout. All numbers are little-endian.

``<shard>.ids``     token IDs of documents in key order, as uint16 if they fit, otherwise uint32
``<shard>.bounds``  int64 token offsets of each document's start and of the end of the shard
``<part>.index``    for one hash partition of the keys: minimal perfect hash pilots, each slot's
                    entry offset, and the entries (fingerprint, shard, first document, count)
``catalog``         Parquet table listing the keys, which the index itself does not store
``store.json``      file manifest; written last, so that a store is either complete or absent

Each task attempt writes to a unique file name, and the manifest lists only successful attempts. A
lost executor can leave orphaned files behind, but cannot corrupt the store.
"""

import io
import json
import re
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    pmod,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from tallyhouse.llm import perfect_hash
from tallyhouse.llm.batches import (
    MEGABYTE,
    split_batch,
    prefix_sums,
    concat_ranges,
    sanitize_text,
)
from tallyhouse.llm.frames import releasing_shuffles, get_shuffle_partitions
from tallyhouse.llm.token_encoder import TokenEncoder, supports_word_caching
from tallyhouse.sources.folders import Folder

_MANIFEST_FILE = "store.json"
_WORD, _OFFSET = np.dtype("<i4"), np.dtype("<i8")
_INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<i8"), ("shard", "<i4"), ("first", "<i4"), ("count", "<i4")]
)
_SPARK_HASH_SEED = 42


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _open_output(uri: str) -> pa.NativeFile:
    fs, path = _resolve_uri(uri)
    fs.create_dir(path.rpartition("/")[0])
    return fs.open_output_stream(path, compression=None)


def _open_input(
    uri: str, buffer_size: int = io.DEFAULT_BUFFER_SIZE
) -> io.BufferedReader:
    fs, path = _resolve_uri(uri)
    return io.BufferedReader(fs.open_input_file(path), buffer_size)


def _read_array(
    file: io.BufferedReader, dtype, start: int, count: int, base_offset: int = 0
) -> np.ndarray:
    item_size = np.dtype(dtype).itemsize
    file.seek(base_offset + int(start) * item_size)
    return np.frombuffer(file.read(int(count) * item_size), dtype)


def _section_offsets(num_keys: int) -> tuple[int, int]:
    """Return the byte offsets of the slot and entry sections in an index of ``num_keys`` keys."""
    slots_offset = perfect_hash.bucket_count(num_keys) * _WORD.itemsize
    return slots_offset, slots_offset + (num_keys + 1) * _WORD.itemsize


def _with_hashes(keys_df: DataFrame, num_partitions: int) -> DataFrame:
    """Add each key's hash, its index partition, and a fingerprint to resolve slot collisions."""
    key_hash = xxhash64("doc_id")
    fingerprint = xxhash64("doc_id", "doc_id")
    return keys_df.withColumns(
        {
            "hash": key_hash,
            "fingerprint": fingerprint,
            "part": pmod(key_hash, num_partitions),
        }
    )


def _hash_key(key: int | None) -> tuple[int, int]:
    """Compute the two hashes of ``_with_hashes`` locally. As in Spark, null hashes to the seed."""
    key_hash = fingerprint = _SPARK_HASH_SEED
    if key is not None:
        key_hash = xxhash.xxh64_intdigest(struct.pack("<q", key), _SPARK_HASH_SEED)
        fingerprint = xxhash.xxh64_intdigest(struct.pack("<q", key), key_hash)
    return struct.unpack("<qq", struct.pack("<QQ", key_hash, fingerprint))


@dataclass(frozen=True)
class TokenStore:
    """Reader for an existing token store.

    ``shards`` maps each shard ID to (file name, starting token offset), and ``indexes`` maps each
    index partition ID to (file name, key count).
    """

    folder: str
    id_type: str
    parts: int
    shards: dict[str, tuple[str, int]]
    indexes: dict[str, tuple[str, int]]

    @classmethod
    def open(cls, uri: str) -> "TokenStore":
        """Open the store at an absolute path or URI. Does not require a Spark session."""
        with _open_input(f"{uri}/{_MANIFEST_FILE}") as file:
            manifest = json.loads(file.read())
        return cls(f"{uri}/{manifest.pop('files')}", **manifest)

    def keys(self, spark: SparkSession) -> DataFrame:
        """List the ``doc_id`` of every stored document."""
        return spark.read.parquet(f"{unquote(self.folder)}/catalog").select("doc_id")

    def get(self, key: int | None) -> list[np.ndarray]:
        """Return the token IDs of the documents with ``key``, in five small reads without Spark."""
        key_hash, fingerprint = _hash_key(key)
        name, num_keys = self.indexes.get(str(key_hash % self.parts), ("", 0))
        if not num_keys:
            return []
        hashes, (slots_offset, entries_offset) = np.array([key_hash]).view(
            np.uint64
        ), _section_offsets(num_keys)
        with _open_input(f"{self.folder}/{name}.index") as file:
            pilot = _read_array(
                file, _WORD, perfect_hash.get_buckets(hashes, num_keys)[0], 1
            )
            slot = perfect_hash.get_slots(hashes, pilot, num_keys)[0]
            start, end = _read_array(file, _WORD, slot, 2, slots_offset)
            entries = _read_array(
                file, _INDEX_ENTRY_DTYPE, start, end - start, entries_offset
            )
        matches = entries[entries["fingerprint"] == fingerprint]
        return [
            ids
            for entry in matches
            for _, _, ids in self._documents(entry["shard"], [entry])
        ]

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Fetch the documents for each distinct ``doc_id``. Unknown keys produce no rows.

        ``start`` is the document's global token offset, and ``ids`` holds its token IDs as
        little-endian uint32. Only keys and offsets are shuffled, and each shard is read in order.
        """
        distinct_df = keys_df.select(col("doc_id").cast("long")).distinct()
        hashed_df = _with_hashes(distinct_df, self.parts)
        partitioned_df = hashed_df.repartition("part").sortWithinPartitions("part")
        entries_df = partitioned_df.mapInArrow(
            self._locate, "doc_id long, shard int, first int, count int"
        )
        sharded_df = entries_df.repartitionById(max(len(self.shards), 1), "shard")
        sorted_df = sharded_df.sortWithinPartitions("shard", "first")
        return sorted_df.mapInArrow(self._fetch, "doc_id long, start long, ids binary")

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_name = None
        for batch in batches:
            partitions = batch["part"].to_numpy()
            for partition in (
                p for p in np.unique(partitions) if str(p) in self.indexes
            ):
                name, num_keys = self.indexes[str(partition)]
                if name != loaded_name:
                    loaded_name, (slots_offset, entries_offset) = (
                        name,
                        _section_offsets(num_keys),
                    )
                    with _open_input(f"{self.folder}/{name}.index") as file:
                        pilots = _read_array(
                            file, _WORD, 0, perfect_hash.bucket_count(num_keys)
                        )
                        slot_starts = _read_array(
                            file, _WORD, 0, num_keys + 1, slots_offset
                        )
                        entries = _read_array(
                            file, _INDEX_ENTRY_DTYPE, 0, slot_starts[-1], entries_offset
                        )
                requests = batch.filter(partitions == partition)
                hashes = requests["hash"].to_numpy().view(np.uint64)
                slots = perfect_hash.get_slots(
                    hashes, pilots[perfect_hash.get_buckets(hashes, num_keys)], num_keys
                )
                counts = slot_starts[slots + 1] - slot_starts[slots]
                candidates = entries[concat_ranges(slot_starts[slots], counts)]
                requests = requests.take(np.repeat(np.arange(len(requests)), counts))
                locations = {
                    field: candidates[field].copy()
                    for field in ("shard", "first", "count")
                }
                is_match = (
                    candidates["fingerprint"] == requests["fingerprint"].to_numpy()
                )
                yield pa.record_batch(
                    {"doc_id": requests["doc_id"], **locations}
                ).filter(is_match)

    def _documents(
        self, shard: int, entries, buffer_size: int = io.DEFAULT_BUFFER_SIZE
    ) -> Iterator[tuple]:
        """Yield (entry, global token offset, token IDs) per document in one shard's ``entries``."""
        name, shard_offset = self.shards[str(shard)]
        path = f"{self.folder}/{name}"
        with _open_input(f"{path}.bounds", buffer_size) as bounds_file, _open_input(
            f"{path}.ids", buffer_size
        ) as ids_file:
            for entry in entries:
                for doc_index in range(entry["first"], entry["first"] + entry["count"]):
                    start, end = _read_array(
                        bounds_file, _OFFSET, doc_index, 2
                    ).tolist()
                    yield entry, shard_offset + start, _read_array(
                        ids_file, self.id_type, start, end - start
                    )

    def _fetch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()}
        )
        entries = (entry for batch in batches for entry in batch.to_pylist())
        rows, buffered_bytes = [], 0
        for shard, shard_entries in groupby(entries, lambda entry: entry["shard"]):
            for entry, start, ids in self._documents(shard, shard_entries, MEGABYTE):
                rows.append(
                    {**entry, "start": start, "ids": ids.astype("<u4").tobytes()}
                )
                buffered_bytes += ids.nbytes + _INDEX_ENTRY_DTYPE.itemsize
                if buffered_bytes > MEGABYTE:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


def _write_shards(
    docs_df: DataFrame, tokenizer_json: str, end_id: int, id_type: str, folder: str
) -> DataFrame:
    """Tokenize each key range into one shard, and return the location of every document."""
    cache_words = supports_word_caching(tokenizer_json)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        shard = task.partitionId()
        name = f"{task.partitionId():06}-{task.taskAttemptId()}"
        encoder = TokenEncoder(tokenizer_json, cache_words)
        docs_written = 0
        tokens_written = 0
        path = f"{folder}/{name}"
        with _open_output(f"{path}.bounds") as bounds_file, _open_output(
            f"{path}.ids"
        ) as ids_file:
            bounds_file.write(np.zeros(1, _OFFSET))
            for batch in batches:
                keys = batch["doc_id"]
                for ids in map(encoder, split_batch(batch["text"], 24 * MEGABYTE)):
                    num_docs, offsets = len(ids), ids.offsets.to_numpy()
                    flat_ids = ids.values.to_numpy().astype(id_type)
                    ids_file.write(np.insert(flat_ids, offsets[1:], end_id))
                    lengths = np.diff(offsets).astype(_OFFSET) + 1
                    bounds_file.write(tokens_written + lengths.cumsum())
                    shard_cols = [pa.repeat(shard, num_docs), pa.repeat(name, num_docs)]
                    yield pa.record_batch(
                        [
                            keys[:num_docs],
                            *shard_cols,
                            docs_written + np.arange(num_docs),
                            lengths,
                        ],
                        ["doc_id", "shard", "name", "number", "n_tokens"],
                    )
                    keys, docs_written = keys[num_docs:], docs_written + num_docs
                    tokens_written += lengths.sum()

    # The text hash breaks doc_id ties; the source partition ID salts identical rows to avoid skew.
    texts_df = docs_df.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text"), col("origin")]
    partitioned_df = texts_df.withColumn(
        "origin", spark_partition_id()
    ).repartitionByRange(*sort_keys)
    schema = "doc_id long, shard long, name string, number long, n_tokens long"
    return (
        partitioned_df.sortWithinPartitions(*sort_keys)
        .drop("origin")
        .mapInArrow(write_shard, schema)
    )


def _write_indexes(
    catalog_df: DataFrame, num_partitions: int, folder: str
) -> DataFrame:
    """Write one perfect hash index per key partition. A duplicate key has one entry per shard."""

    def write_index(table: pa.Table) -> pa.Table:
        table = table.sort_by("shard")
        hashes, hash_indices = np.unique(
            table["hash"].to_numpy().view(np.uint64), return_inverse=True
        )
        num_keys = len(hashes)
        pilots = perfect_hash.find_pilots(hashes)
        slots = perfect_hash.get_slots(
            hashes, pilots[perfect_hash.get_buckets(hashes, num_keys)], num_keys
        )
        entries = np.rec.fromarrays(
            [table[field].to_numpy() for field in _INDEX_ENTRY_DTYPE.names],
            _INDEX_ENTRY_DTYPE,
        )
        partition = table["part"][0].as_py()
        name = f"{partition:06}-{TaskContext.get().taskAttemptId()}"
        with _open_output(f"{folder}/{name}.index") as file:
            file.write(pilots.astype(_WORD))
            file.write(prefix_sums(np.bincount(slots[hash_indices])).astype(_WORD))
            file.write(entries[np.argsort(slots[hash_indices], stable=True)].tobytes())
        return pa.table({"part": [partition], "name": [name], "size": [num_keys]})

    entries_df = catalog_df.groupBy("doc_id", "shard").agg(
        F.min("number").alias("first"), F.count("*").alias("count")
    )
    by_partition = _with_hashes(entries_df, num_partitions).groupBy("part")
    return by_partition.applyInArrow(write_index, "part long, name string, size long")


def write_token_store(
    docs_df: DataFrame,
    tokenizer_path: str,
    target: str,
    end_id: int,
    keys_per_index: int = 100_000,
) -> TokenStore:
    """Tokenize each ``text`` in full, append ``end_id``, and store the IDs in ``doc_id`` order.

    A null or empty text is stored as just ``end_id``. Rows with a duplicate key are stored
    contiguously, and a lookup returns all of them; a null key sorts last and can also be looked up.
    Other columns are ignored, and empty input produces an empty store. Raises ``FileExistsError``
    if ``target`` already contains a store.
    """
    spark = docs_df.sparkSession
    root = Folder(spark, target)
    data_dir = f"files-{uuid.uuid4().hex}"
    if _MANIFEST_FILE in root.entries():
        raise FileExistsError(f"{target} already holds a token store.")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    id_type = "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"
    folder = f"{root.uri()}/{data_dir}"
    catalog_path = f"{target}/{data_dir}/catalog"
    with releasing_shuffles(spark):
        locations_df = _write_shards(
            docs_df, tokenizer.to_str(), end_id, id_type, folder
        )
        locations_df.write.parquet(catalog_path)

    catalog_df = spark.read.schema(locations_df.schema).parquet(catalog_path)
    aggregates = F.sum("n_tokens").alias("n_tokens"), F.count("*").alias("documents")
    shards = sorted(catalog_df.groupBy("shard", "name").agg(*aggregates).collect())
    shard_offsets = accumulate((shard.n_tokens for shard in shards), initial=0)
    num_docs = sum(shard.documents for shard in shards)
    num_partitions = max(num_docs // keys_per_index, get_shuffle_partitions(spark))
    indexes = _write_indexes(catalog_df, num_partitions, folder).collect()
    manifest = {
        "files": data_dir,
        "id_type": id_type,
        "parts": num_partitions,
        "shards": {
            row.shard: (row.name, offset) for row, offset in zip(shards, shard_offsets)
        },
        "indexes": {row.part: (row.name, row.size) for row in indexes},
    }
    root.add_text(_MANIFEST_FILE, json.dumps(manifest))
    return TokenStore.open(root.uri())
