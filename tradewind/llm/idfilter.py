"""A Bloom filter of fixed size that tells which ids may be in a table.

Sent to the tasks that scan a large table, it keeps most rows without a partner
out of the shuffle before a join. It never drops a partner. Its size stays the
same however many ids there are; with very many, it merely lets more rows
through, and the join that follows still decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.textarrays import mix

BITS = 25  # 4 MB
_WORD = 6


class IdFilter:
    def __init__(self, words: np.ndarray, bits: int):
        self._words, self._bits = words, bits

    @classmethod
    def of(cls, ids: DataFrame, column: str, size: int = BITS) -> IdFilter:
        """Filter of ``2^size`` bits for the bigint ``column``; a 64th as many words reach the driver at most."""

        def positions(batches):
            bits = np.zeros(1 << (size - _WORD), dtype=np.uint64)
            for batch in batches:
                for at in cls._positions(batch.column(0).drop_null().to_numpy(), size):
                    np.bitwise_or.at(bits, at >> np.uint64(_WORD), np.uint64(1) << (at & np.uint64(63)))
            used = np.flatnonzero(bits)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(bits[used].view(np.int64))], ["word", "bits"])

        rows = (
            ids.select(F.col(column).cast("bigint"))
            .mapInArrow(positions, "word bigint, bits bigint")
            .groupBy("word")
            .agg(F.bit_or("bits").alias("bits"))
            .toArrow()
        )
        words = np.zeros(1 << (size - _WORD), dtype=np.uint64)
        words[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
        return cls(words, size)

    @staticmethod
    def _positions(ids: np.ndarray, bits: int) -> list[np.ndarray]:
        """Two bits for each id."""
        first = mix(ids.astype(np.int64).view(np.uint64) + np.uint64(1))
        return [h >> np.uint64(64 - bits) for h in (first, mix(first))]

    def may_hold(self, ids: np.ndarray) -> np.ndarray:
        one, two = (
            self._words[at >> np.uint64(_WORD)] >> (at & np.uint64(63)) & np.uint64(1)
            for at in self._positions(ids, self._bits)
        )
        return (one & two).astype(bool)

    def rows(self, batch: pa.RecordBatch, column: str, found: bool = True) -> pa.RecordBatch:
        """The rows of a batch whose id may be in the table, or the others; nulls never are."""
        ids = batch.column(column)
        keep = self.may_hold(ids.cast(pa.int64()).fill_null(0).to_numpy()) & ids.is_valid().to_numpy(zero_copy_only=False)
        return batch.filter(pa.array(keep == found))

    def part(self, df: DataFrame, column: str, found: bool = True) -> DataFrame:
        """The rows of a table whose id may be in the other one, or those whose id is surely not."""

        def pick(batches):
            for batch in batches:
                yield self.rows(batch, column, found)

        return df.mapInArrow(pick, df.schema)
