"""Running Python over Arrow batches of bounded size, and turning their texts into numpy arrays."""

from __future__ import annotations

import io
import os
import weakref
import zipfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from meterproof.folders import Scratch

_BLOCK_BYTES = 2 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# An odd multiplier with evenly spread bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_contexts_with_package = weakref.WeakSet()


def _iter_module_sources(folder, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def prepare_workers(spark: SparkSession) -> None:
    """Let Python workers import this library even where it isn't installed, and keep their input batches small.

    Spark's default batch suits narrow rows. With texts it reaches 64 MB, which is held several times over
    outside the heap. A limit that the session has set for itself is left as it is.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(_BLOCK_BYTES))
    context = spark.sparkContext
    if context in _contexts_with_package:
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for name, source in _iter_module_sources(
            resources.files("meterproof"), "meterproof"
        ):
            archive.writestr(name, source)
    folder = Scratch(spark).folder
    target = folder / f"meterproof-{xxhash.xxh64_hexdigest(folder.path.encode())}.zip"
    target.write_bytes(content.getvalue())
    context.addPyFile(target.uri)
    _contexts_with_package.add(context)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def iter_block_slices(values: pa.Array) -> Iterator[slice]:
    """Cut an array of texts or of lists of numbers into runs of whole rows, of about two megabytes each."""
    is_list = pa.types.is_list(values.type)
    lengths = (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
    )
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    return iter_run_slices(starts * (8 if is_list else 1) // _BLOCK_BYTES)


def iter_run_slices(keys: np.ndarray) -> Iterator[slice]:
    """The stretches over which ``keys`` stays the same."""
    starts = np.flatnonzero(run_start_mask(keys)).tolist()
    return map(slice, starts, [*starts[1:], len(keys)])


def run_start_mask(keys: np.ndarray) -> np.ndarray:
    """Whether each element differs from the one before it."""
    starts = np.ones(len(keys), bool)
    starts[1:] = keys[1:] != keys[:-1]
    return starts


def make_block_udf(
    spark: SparkSession, compute: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """Make a column function of ``compute``, which gets a block of each column and returns a result per row.

    The first column decides how many rows a block holds.
    """
    prepare_workers(spark)

    def over_blocks(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for block in iter_block_slices(columns[0]):
                yield compute(*(column[block] for column in columns))

    over_blocks.__name__ = compute.__name__
    return F.arrow_udf(over_blocks, returns)


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Deal ``values`` out into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), pa.array(values)
    )


@dataclass(frozen=True)
class Words:
    """The words of some texts in order: for each, the row of its text and its place in ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split at ASCII white space. A null text has no words."""
        parts = pc.ascii_split_whitespace(texts.fill_null(""))
        present = pc.greater(pc.binary_length(parts.flatten()), 0)
        coded = parts.flatten().filter(present).dictionary_encode()
        rows = pc.list_parent_indices(parts).filter(present)
        return cls(coded.dictionary, coded.indices.to_numpy(), rows.to_numpy())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        spellings = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )[self.codes]


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive hashes, which depends on their order."""
    combined = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        combined += hashes[offset : offset + len(combined)]
        combined *= _HASH_MULTIPLIER
        combined ^= combined >> np.uint64(29)
    return combined
