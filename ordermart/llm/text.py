"""Words of texts as arrays, for code that runs inside tasks, and session settings for it.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage
return.  ``bytes.split`` splits at exactly these and ``bytes.lower`` changes only A-Z.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ordermart.session import prepare

#: The same words in Java's regular expressions.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"
#: Texts are worked on in slices of about this many bytes, so memory doesn't follow the batch.
SLICE_BYTES = 2_000_000


def tuned(spark: SparkSession) -> SparkSession:
    """The session with batches of texts that fit a Python worker, and larger shuffled shares, as texts shrink less."""
    prepare(spark)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(16 << 20))
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "true")
    return spark


def raw(text: str | Column = "text") -> Column:
    """A text column as UTF-8 bytes; null counts as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column, F.lit("")).cast("binary")


def fold_of(folds: int, doc_id: str = "doc_id") -> Column:
    """The fold of a document: crc32 of its id as text, modulo the number of folds (null id: 0)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(0))


def slices(texts: Iterable[bytes], size: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """Consecutive texts in lists of about ``size`` bytes; a longer text stands alone."""
    held: list[bytes] = []
    total = 0
    for text in texts:
        if held and total + len(text) > size:
            yield held
            held, total = [], 0
        held.append(text)
        total += len(text)
    if held:
        yield held


def words(texts: list[bytes], lower: bool = False, ids: dict[bytes, int] | None = None) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """The texts' words in order as ids, the distinct words by id, and each text's word count.

    Words already in ``ids`` keep their numbers, and new ones are added to it.  Arrow splits and numbers
    the words, so Python handles each distinct one once, not each occurrence.
    """
    trimmed = [(text.lower() if lower else text).strip() for text in texts]
    # Arrow's split would give an empty text one empty word.
    full = np.array([len(x) > 0 for x in trimmed], bool)
    split = pc.ascii_split_whitespace(pa.array([x for x in trimmed if x], pa.binary()).view(pa.string()))
    counts = np.zeros(len(texts), np.int64)
    counts[full] = pc.list_value_length(split).to_numpy()
    found = split.flatten().dictionary_encode()
    distinct, numbers = found.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False).tolist(), found.indices.to_numpy()
    if ids is None:
        return numbers, distinct, counts
    new = [x for x in distinct if x not in ids]
    ids.update(zip(new, range(len(ids), len(ids) + len(new))))
    return np.fromiter(map(ids.__getitem__, distinct), np.int32, len(distinct))[numbers], list(ids), counts


def hashed(distinct: Iterable[bytes]) -> np.ndarray:
    """A 64-bit hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def summed(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of each text's share of the values; counts has the lengths of the shares."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]
