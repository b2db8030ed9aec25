"""Words, phrases and their 64-bit hashes, shared by the text operators.

A word is a run of characters other than space and the control characters 9 to
13.  ``bytes.split`` splits UTF-8 text at exactly these, and ``bytes.lower``
changes only the letters A to Z.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from lectern.session import new_workspace

WORD = r"[^\x20\x09-\x0D]+"

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIXER = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_TO_SPACE = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a new Parquet table in the shared checkpoint folder: compact, and cuts the lineage."""
    path = new_workspace(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_words(words: list[bytes]) -> np.ndarray:
    """One well-mixed 64-bit hash per word, the same on every machine."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> _SHIFT)) * _MIXER
    values = (values ^ (values >> _SHIFT)) * _MIXER
    return values ^ (values >> _SHIFT)


def hash_phrases(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive words, from the words' hashes."""
    count = max(0, len(hashes) - length + 1)
    out = np.zeros(count, np.uint64)
    for k in range(length):
        out = out * _MULTIPLIER + hashes[k:k + count]
    return mix(out)


def binary_values(batch: pa.RecordBatch | pa.Table, name: str) -> list[bytes | None]:
    """A text column as UTF-8 bytes, without decoding it to Python strings."""
    return batch.column(name).cast(pa.large_binary()).to_pylist()


def plain_words(text: bytes | None) -> list[bytes]:
    """Words without ASCII punctuation, A to Z in lower case."""
    return (text or b"").lower().translate(_TO_SPACE).split()


def slices(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that little text is unpacked at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
