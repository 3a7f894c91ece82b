"""Build word n-gram (shingle) sets and count how many of each document's shingles occur in other rows."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meterproof.llm.batches import (
    Words,
    iter_block_slices,
    make_block_udf,
    to_list_array,
    prepare_workers,
    run_start_mask,
    iter_run_slices,
    rolling_hashes,
)
from meterproof.llm.columns import group_round_robin, with_struct_fields
from meterproof.llm.parcels import pack, pack_ids, unpack, unpack_ids

# Target amount of input text per bucket, roughly one million shingles.
_TEXT_BYTES_PER_BUCKET = 8 << 20
_SET_STATS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "n_shared": pa.int64(),
        "n_rows": pa.int64(),
    }
)
# Each shuffled message holds either one document's set stats or a payload of packed arrays.
_PACKED_COLUMNS = ("single", "owners", "repeated")
_MESSAGE_SCHEMA = pa.schema(
    [
        ("bucket", pa.int32()),
        *((name, pa.binary()) for name in _PACKED_COLUMNS),
        *_SET_STATS_SCHEMA,
    ]
)


def hash_shingle_sets(
    texts: pa.Array, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct 64-bit shingle hashes, and the size of each set.

    ASCII letters are lowercased. A text with fewer than ``ngram_size`` words has one shingle, or none if it
    has no words.
    """
    words = Words.of(pc.ascii_lower(texts))
    # Zero-pad each text so that windows never span two texts and short texts still fill one window.
    positions = np.arange(len(words.rows)) + words.rows * (ngram_size - 1)
    padded = np.zeros(len(positions) + len(texts) * (ngram_size - 1), np.uint64)
    padded[positions] = words.hashes()
    last_word_idx = (
        np.cumsum(np.bincount(words.rows, minlength=len(texts)))[words.rows] - 1
    )
    is_shingle_start = run_start_mask(words.rows) | (
        np.arange(len(positions)) + ngram_size - 1 <= last_word_idx
    )
    shingles = rolling_hashes(padded, ngram_size)[positions[is_shingle_start]]
    row_indices = words.rows[is_shingle_start]
    for text_slice in iter_run_slices(row_indices):
        shingles[text_slice].sort()
    is_distinct = run_start_mask(shingles) | run_start_mask(row_indices)
    return shingles[is_distinct], np.bincount(
        row_indices[is_distinct], minlength=len(texts)
    )


def _compute_digests(shingles: np.ndarray, sizes: np.ndarray) -> pa.Array:
    shingle_sets = np.split(shingles, np.cumsum(sizes)[:-1])
    return pa.array(
        [xxhash.xxh3_128_digest(shingle_set) for shingle_set in shingle_sets],
        pa.binary(),
    )


def with_shingle_sets(docs_df: DataFrame, ngram_size: int) -> DataFrame:
    """Add the ``shingles`` of each row's text and a ``digest`` that is identical for equal sets."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingles, sizes = hash_shingle_sets(texts, ngram_size)
        fields = [
            to_list_array(shingles.view(np.int64), sizes),
            _compute_digests(shingles, sizes),
        ]
        return pa.StructArray.from_arrays(fields, ["shingles", "digest"])

    shingle_udf = make_block_udf(
        docs_df.sparkSession, compute_shingles, "shingles array<long>, digest binary"
    )
    return with_struct_fields(docs_df, shingle_udf("text"), ["shingles", "digest"])


def _build_message_table(**columns) -> pa.Table:
    """Build a message table from the given columns, filling the rest of the schema with nulls."""
    n_rows = len(columns["bucket"])
    return pa.table(
        [
            columns.get(field.name, pa.nulls(n_rows, field.type))
            for field in _MESSAGE_SCHEMA
        ],
        _MESSAGE_SCHEMA,
    )


def _bucket_for_hash(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.int64) % n_buckets


def _bucket_for_id(ids: np.ndarray, n_buckets: int) -> np.ndarray:
    return _bucket_for_hash(rolling_hashes(ids.view(np.uint64), 1), n_buckets)


def _sort_by_bucket(
    n_buckets: int, buckets: np.ndarray, *columns: np.ndarray
) -> list[np.ndarray]:
    """Stable-sort ``buckets`` and the parallel arrays in ``columns`` by bucket."""
    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    return [column[order] for column in (buckets, *columns)]


def _merge_set_stats(stats: pa.Table) -> dict[str, np.ndarray]:
    """Aggregate to one row per ``doc_id`` in ascending order, keeping the largest set and summing the counts."""
    stats = stats.sort_by(
        [("doc_id", "ascending"), ("size", "descending"), ("digest", "descending")]
    )
    columns = {name: stats[name].to_numpy() for name in _SET_STATS_SCHEMA.names}
    group_starts = np.flatnonzero(run_start_mask(columns["doc_id"]))
    totals = {
        name: np.add.reduceat(columns[name], group_starts)
        for name in ("n_shared", "n_rows")
    }
    return {name: values[group_starts] for name, values in columns.items()} | totals


def _pack_block(
    ids: np.ndarray, texts: pa.Array, ngram_size: int, n_buckets: int
) -> pa.Table:
    """Pre-aggregate a block of texts into per-document stats and one payload of distinct shingles per bucket.

    Shingles repeated within the block are counted locally and shuffled without document IDs, so even one that
    occurs in every text takes a single entry. Within a bucket, shingles are keyed by 32 bits of their hash.
    """
    shingles, sizes = hash_shingle_sets(texts, ngram_size)
    row_indices = np.repeat(np.arange(len(texts)), sizes)
    buckets, keys, row_indices = _sort_by_bucket(
        n_buckets,
        _bucket_for_hash(shingles, n_buckets),
        shingles.astype(np.uint32),
        row_indices,
    )
    composite_keys = buckets << 32 | keys
    order = np.argsort(composite_keys)
    is_run_start = run_start_mask(composite_keys[order])
    is_first, is_single = np.empty((2, len(composite_keys)), bool)
    is_first[order], is_single[order] = is_run_start, is_run_start & np.roll(
        is_run_start, -1
    )

    n_shared = np.bincount(row_indices[~is_single], minlength=len(texts))
    stats = _merge_set_stats(
        pa.table(
            [
                ids,
                sizes,
                _compute_digests(shingles, sizes),
                n_shared,
                np.ones_like(ids),
            ],
            _SET_STATS_SCHEMA,
        )
    )
    target_buckets = buckets[run_start_mask(buckets)]
    is_repeated = is_first & ~is_single
    payloads = _build_message_table(
        bucket=target_buckets,
        single=pack(keys[is_single], buckets[is_single], target_buckets),
        owners=pack_ids(
            ids[row_indices[is_single]], buckets[is_single], target_buckets
        ),
        repeated=pack(keys[is_repeated], buckets[is_repeated], target_buckets),
    )
    return pa.concat_tables(
        [
            _build_message_table(
                bucket=_bucket_for_id(stats["doc_id"], n_buckets), **stats
            ),
            payloads,
        ]
    )


def _emit_shared_counts(messages: pa.Table, n_buckets: int) -> pa.Table:
    """Find a bucket's shingles that occur in multiple blocks and emit ``n_shared`` increments for their documents."""
    single_keys = unpack(messages["single"], np.uint32)
    keys = np.concatenate([single_keys, unpack(messages["repeated"], np.uint32)])
    indexed_keys = np.sort(
        keys.astype(np.uint64) << np.uint64(32) | np.arange(len(keys), dtype=np.uint64)
    )
    is_run_start = run_start_mask(indexed_keys >> np.uint64(32))
    shared_indices = indexed_keys[~(is_run_start & np.roll(is_run_start, -1))].astype(
        np.uint32
    )
    doc_ids = np.sort(
        unpack_ids(messages["owners"])[
            shared_indices[shared_indices < len(single_keys)]
        ]
    )
    doc_buckets, doc_ids = _sort_by_bucket(
        n_buckets, _bucket_for_id(doc_ids, n_buckets), doc_ids
    )
    target_buckets = doc_buckets[run_start_mask(doc_buckets)]
    increments = _build_message_table(
        bucket=target_buckets, owners=pack_ids(doc_ids, doc_buckets, target_buckets)
    )
    return pa.concat_tables(
        [
            messages.filter(messages["doc_id"].is_valid()).cast(_MESSAGE_SCHEMA),
            increments,
        ]
    )


def _merge_shared_counts(messages: pa.Table) -> pa.Table:
    stats = _merge_set_stats(messages.filter(messages["doc_id"].is_valid()))
    doc_ids, increments = np.unique(unpack_ids(messages["owners"]), return_counts=True)
    stats["n_shared"][np.searchsorted(stats["doc_id"], doc_ids)] += increments
    return pa.table(stats, _SET_STATS_SCHEMA)


def compute_set_stats(docs_df: DataFrame, ngram_size: int) -> DataFrame:
    """Compute the shingle set ``size``, ``digest``, ``n_rows`` and ``n_shared`` for each non-null ``doc_id``.

    ``n_shared`` counts the document's shingles that also occur in any other row. Collisions between truncated
    hashes can only increase it, so it is a safe upper bound for pruning. If several rows have the same ID, the
    largest set represents the document.

    The shuffle costs five to six bytes per shingle. From about a terabyte of text, the number of buckets
    approaches the number of shingles per block, and the cost rises to one row per shingle.
    """
    spark = docs_df.sparkSession
    prepare_workers(spark)
    text_bytes = (
        docs_df.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 32)).first()[0] or 1
    )
    n_buckets = max(
        math.ceil(text_bytes / _TEXT_BYTES_PER_BUCKET),
        spark.sparkContext.defaultParallelism,
    )

    def pack_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_block_slices(batch["text"]):
                ids = batch["doc_id"][block].to_numpy()
                texts = batch["text"][block]
                yield from _pack_block(ids, texts, ngram_size, n_buckets).to_batches()

    def emit_increments(messages: pa.Table) -> pa.Table:
        return _emit_shared_counts(messages, n_buckets)

    # Sort so that a task retried after executor loss gets the same blocks and produces the same payloads.
    packed_df = docs_df.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_shingles, from_arrow_schema(_MESSAGE_SCHEMA)
    )
    partial_stats_df = group_round_robin(packed_df, "bucket", n_buckets).applyInArrow(
        emit_increments, packed_df.schema
    )
    return group_round_robin(partial_stats_df, "bucket", n_buckets).applyInArrow(
        _merge_shared_counts, from_arrow_schema(_SET_STATS_SCHEMA)
    )
