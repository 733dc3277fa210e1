"""Pre-filter a large table to the rows that may match a set of keys, without shuffling the rest.

A key set too large to broadcast still fits in a Bloom filter, at two bytes per key. The filter has
no false negatives, so an exact operation on the candidate rows gives exact results. Its size is
capped below the broadcast limit; beyond that, more keys only raise the false positive rate.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from fleetlife.functions.values import aliased_columns
from fleetlife.plans import sizing
from fleetlife.plans.checkpoints import materialize

_BYTES_PER_KEY = 2
_HASHES_PER_KEY = 4
_WORDS_PER_PAGE = 32


class BloomFilter:
    """A Bloom filter over the rows of ``keys``, sized for about ``n_keys`` entries."""

    def __init__(self, keys: DataFrame, n_keys: int) -> None:
        n_bytes = min(
            _BYTES_PER_KEY * n_keys, sizing.broadcast_limit(keys.sparkSession) // 2
        )
        n_pages = max(1, math.ceil(n_bytes / (8 * _WORDS_PER_PAGE)))

        # Cast to the key types, since equal numbers of different types hash differently.
        cast_keys = ", ".join(
            f"try_cast(`{name}` AS {dtype})" for name, dtype in keys.dtypes
        )
        bit_masks = (
            f"shiftleft(1L, int(_sieve_hash >> {6 * i} & 63))"
            for i in range(_HASHES_PER_KEY)
        )
        self._hash = f"xxhash64({cast_keys}) AS _sieve_hash"
        self._place = {
            "_sieve_page": f"pmod(_sieve_hash >> 32, {n_pages})",
            "_sieve_word": f"int(pmod(_sieve_hash >> 24, {_WORDS_PER_PAGE}))",
            "_sieve_marks": " | ".join(bit_masks),
        }

        dense_words = f"transform(sequence(0, {_WORDS_PER_PAGE - 1}), i -> coalesce(words[i], 0L))"
        self._pages = materialize(
            self._placed(keys)
            .groupBy("_sieve_page", "_sieve_word")
            .agg(*aliased_columns(marks="bit_or(_sieve_marks)"))
            .groupBy("_sieve_page")
            .agg(
                *aliased_columns(
                    words="map_from_entries(collect_list(struct(_sieve_word, marks)))"
                )
            )
            .selectExpr("_sieve_page", f"{dense_words} AS _sieve_words")
        ).rows

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows that may match a key and rows that definitely do not.

        Rows with the same key stay together. Both outputs read ``df``, so pass a plain scan.
        """
        joined_df = self._placed(df).join(broadcast(self._pages), "_sieve_page", "left")
        may_match = expr(
            "(get(_sieve_words, _sieve_word) & _sieve_marks) <=> _sieve_marks"
        )
        candidates_df = joined_df.filter(may_match)
        unmatched_df = joined_df.filter(~may_match)
        return candidates_df.select(*df.columns), unmatched_df.select(*df.columns)

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", self._hash).select(
            "*", *aliased_columns(**self._place)
        )
