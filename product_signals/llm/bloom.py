"""Size-bounded Bloom filters, built with Spark from any number of hashes.

Each hash sets four bits in a single 64-bit word (Putze, Sanders and Singler, 2007). There are no false negatives.
Once the size limit is reached, adding members only raises the false positive rate, so use a filter to skip work but
never to determine a result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from product_signals.functions.expressions import to_aliased_columns

# This many members per word gives a false positive rate of about 0.5%.
_MEMBERS_PER_WORD = 4
_BIT_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``size`` words, stored as a DataFrame with the ``slot`` and ``bits`` of each non-zero word."""

    words: DataFrame
    size: int

    @classmethod
    def of(cls, members_df: DataFrame, hash_expr: str, max_words: int) -> BloomFilter:
        """Build a filter from a 64-bit SQL hash expression. ``members_df`` is read twice, so it should be cheap to scan."""
        size = 1 << min(
            (members_df.count() // _MEMBERS_PER_WORD).bit_length(),
            max_words.bit_length() - 1,
        )
        return cls(
            members_df.groupBy(
                *to_aliased_columns(slot=_word_index_sql(hash_expr, size))
            ).agg(*to_aliased_columns(bits=f"bit_or({_bit_mask_sql(hash_expr)})")),
            size,
        )

    def split(self, df: DataFrame, hash_expr: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` by ``hash_expr`` into possible members and definite non-members, without shuffling it."""
        hashed_df = df.selectExpr("struct(*) AS fields", f"{hash_expr} AS hashed")
        keyed_df = hashed_df.selectExpr(
            "*", f"{_word_index_sql('hashed', self.size)} AS slot"
        )
        joined_df = keyed_df.join(self.words.hint("broadcast"), "slot", "left")
        unset_bits = f"({_bit_mask_sql('hashed')}) & ~coalesce(bits, 0L)"
        return joined_df.filter(f"{unset_bits} = 0").select(
            "fields.*"
        ), joined_df.filter(f"{unset_bits} != 0").select("fields.*")

    def to_array(self) -> np.ndarray:
        """Collect the filter into a dense array of words for ``might_contain``."""
        nonzero_words = self.words.toArrow()
        words = np.zeros(self.size, np.int64)
        words[nonzero_words["slot"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return words.view(np.uint64)


def might_contain(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the unsigned hashes that may be in the filter represented by ``words``."""
    selected_words = words[hashes.view(np.int64) & (len(words) - 1)]
    all_bits_set = np.ones(len(hashes), np.uint64)
    for shift in _BIT_SHIFTS:
        all_bits_set &= selected_words >> (hashes >> shift & 63)
    return all_bits_set.astype(bool)


def _word_index_sql(hash_expr: str, size: int) -> str:
    return f"({hash_expr} & {size - 1}L)"


def _bit_mask_sql(hash_expr: str) -> str:
    return " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned({hash_expr}, {shift}) & 63))"
        for shift in _BIT_SHIFTS
    )
