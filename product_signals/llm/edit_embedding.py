"""Text fingerprints that embed edit distance into Hamming distance.

The embedding is the random walk of Chakraborty, Goldenberg and Koucký (STOC 2016). At each step, a walk emits its
current character, then advances or stays based on a random bit that depends only on the step and that character.
Walks over identical texts stay aligned. An insertion misaligns them, but their offset then drifts randomly until they
realign, so a few edits change only short sections of the output.

A fingerprint is a sample of that output, as in Zhang and Zhang (KDD 2017). Each sample uses reservoir sampling, with
the same random replacement steps for all texts. It is therefore uniform over a text of any length, and two texts sample
the same step whenever possible. The full output is never stored.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from product_signals.llm.documents import get_unused_column_name
from product_signals.llm.workers import to_code_points, ship_package, slice_bounds

# Walks are vectorized across texts, so larger slices amortize the cost of each step.
_SLICE_BYTES = 40 << 20
# Above this many concurrent walks, the working set no longer fits in the CPU cache.
_WALKS_PER_GROUP = 1 << 15
_STEPS_PER_BLOCK = 512
# Below this many active walks, a plain Python loop is faster than NumPy and gives the same result.
_SMALL_WALK_COUNT = 40
# Upper bound on the number of steps in a walk over any string that Spark can hold.
_LAST_STEP = 1 << 33


@dataclass(frozen=True)
class EmbeddingConfig:
    """Fingerprint parameters: ``walks`` independent random walks, each contributing ``samples`` one-byte samples.

    A band is ``band_samples`` consecutive bytes. Fingerprints are comparable only if built with the same config.
    """

    walks: int = 4
    samples: int = 64
    band_samples: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.walks, self.samples, self.band_samples) < 1
            or self.samples % self.band_samples
        ):
            raise ValueError(
                "an embedding needs at least one walk, whose samples fill whole bands"
            )

    def with_fingerprints(self, df: DataFrame, **text_columns: str) -> DataFrame:
        """Add a binary fingerprint column for each text column, for example ``fingerprint="text"``.

        Identical texts have identical fingerprints and are processed once per batch, even across columns. Null and
        empty texts get an all-zero fingerprint. All rows and other columns are preserved regardless of id; an existing
        column with the same name as a fingerprint column is replaced. Empty input returns an empty result.
        """

        def fingerprint_batch(*columns: pa.Array) -> pa.Array:
            encoded_columns = pa.chunked_array(columns).dictionary_encode().chunks
            distinct_texts = encoded_columns[0].dictionary
            chunks = (
                self.fingerprints(distinct_texts[start:stop])
                for start, stop in slice_bounds(distinct_texts, _SLICE_BYTES)
            )
            fingerprints = pa.array(
                [row.tobytes() for chunk in chunks for row in chunk], pa.binary()
            )
            return pa.StructArray.from_arrays(
                [fingerprints.take(column.indices) for column in encoded_columns],
                list(text_columns),
            )

        ship_package(df.sparkSession)
        fingerprint_udf = F.arrow_udf(
            fingerprint_batch,
            StructType([StructField(name, BinaryType()) for name in text_columns]),
        )
        text_exprs = (
            F.coalesce(F.col(column).cast("string"), F.lit(""))
            for column in text_columns.values()
        )
        struct_col = get_unused_column_name(df, "fingerprints")
        fingerprinted_df = df.withColumn(struct_col, fingerprint_udf(*text_exprs))
        return fingerprinted_df.withColumns(
            {name: F.col(struct_col)[name] for name in text_columns}
        ).drop(struct_col)

    def likeness(self, left_col: str, right_col: str) -> Column:
        """Return the fraction of matching samples in two fingerprint columns, from 0 to 1 (identical texts)."""
        num_samples = self.walks * self.samples

        def compute_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
            pairs = ((a.as_py(), b.as_py()) for a, b in zip(left, right))
            match_masks = (
                (
                    np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8)
                    if a and b
                    else ()
                )
                for a, b in pairs
            )
            return pa.array(
                [np.count_nonzero(mask) / num_samples for mask in match_masks],
                pa.float64(),
            )

        return F.arrow_udf(compute_similarity, "double")(
            F.expr(left_col), F.expr(right_col)
        )

    def bands(self, fingerprint_col: str) -> str:
        """Build SQL for the array of a fingerprint column's LSH band hashes. Near duplicates are likely to share one."""
        band_starts_sql = (
            f"sequence(1, {self.walks * self.samples}, {self.band_samples})"
        )
        return f"transform({band_starts_sql}, at -> xxhash64(at, substring({fingerprint_col}, at, {self.band_samples})))"

    def fingerprints(self, texts: pa.Array) -> np.ndarray:
        """Compute fingerprints as an array of shape (texts, walks, samples)."""
        result = np.zeros((len(texts), self.walks, self.samples), np.uint8)
        lengths = pc.utf8_length(texts).to_numpy()
        length_order = np.argsort(lengths)
        group_size = max(1, _WALKS_PER_GROUP // self.walks)
        for start in range(0, len(texts), group_size):
            group = length_order[start : start + group_size]
            result[group] = self._walked(
                *concat_symbols(texts.take(group)), int(lengths[group[0]])
            )
        return result

    def coins(self, start: int, stop: int) -> np.ndarray:
        """Return a random multiplier per step and walk. A walk advances if the int16 product with its symbol is negative."""
        counters = np.arange(start * self.walks, stop * self.walks, dtype=np.uint64)
        return (
            _splitmix64(counters, 2 * self.seed)
            .astype(np.int16)
            .reshape(-1, self.walks)
        )

    @cache
    def refills(self) -> list[tuple[int, int, int]]:
        """Return the reservoir replacement schedule as (step, walk, sample index) tuples, sorted by step."""
        sample_ids = np.arange(self.walks * self.samples)
        steps = np.zeros(len(sample_ids), np.int64)
        schedule = []
        while len(sample_ids):
            schedule += zip(
                steps.tolist(),
                *(indices.tolist() for indices in np.divmod(sample_ids, self.samples)),
            )
            random_values = _splitmix64(
                (sample_ids * _LAST_STEP + steps).astype(np.uint64), 2 * self.seed + 1
            )
            # After n steps, a reservoir keeps its value through step m with probability n / m.
            steps = np.minimum(
                (steps + 1) * 2.0**64 / (random_values + 1.0), _LAST_STEP
            ).astype(np.int64)
            sample_ids, steps = (
                sample_ids[steps < _LAST_STEP],
                steps[steps < _LAST_STEP],
            )
        return sorted(schedule)

    def _walked(
        self, symbols: np.ndarray, starts: np.ndarray, min_length: int
    ) -> np.ndarray:
        """Run and sample the walks for the texts at ``starts``. Each text must have at least ``min_length`` characters."""
        result = np.zeros((len(starts), self.walks, self.samples), np.uint8)
        active = np.arange(len(starts))
        positions = np.tile(starts, (self.walks, 1))
        step = 0
        for refill_step, walk, sample_idx in self._lasting_refills(min_length):
            while step < refill_step and len(active):
                if step % _STEPS_PER_BLOCK == 0:
                    is_active = symbols[positions].any(axis=0)
                    active = active[is_active]
                    positions = positions.compress(is_active, axis=1)
                    multipliers = self.coins(step, step + _STEPS_PER_BLOCK)
                current_multipliers = multipliers[: refill_step - step]
                multipliers = multipliers[refill_step - step :]
                advance_walks(symbols, positions, current_multipliers)
                step += len(current_multipliers)
            if not len(active):
                break
            current_symbols = symbols[positions[walk]]
            result[active[current_symbols != 0], walk, sample_idx] = (
                compute_sample_bytes(refill_step, current_symbols[current_symbols != 0])
            )
        return result

    def _lasting_refills(self, min_length: int) -> list[tuple[int, int, int]]:
        """Return the replacement schedule without the entries that are guaranteed to be overwritten.

        A walk takes at least one step per character, so only each sample's last refill before ``min_length`` matters.
        """
        refills = self.refills()
        num_guaranteed = bisect_left(refills, (min_length,))
        latest_by_sample = {refill[1:]: refill for refill in refills[:num_guaranteed]}
        return sorted(latest_by_sample.values()) + refills[num_guaranteed:]


def hash_characters(text: str) -> np.ndarray:
    """Hash each character to an odd 16-bit integer."""
    return (to_code_points(text) * np.uint32(0x9E3779B1) >> 16 | 1).astype(np.int16)


def compute_sample_bytes(step: int, symbols: np.ndarray) -> np.ndarray:
    """Hash each symbol together with the step number to a nonzero byte."""
    return _splitmix64(symbols.astype(np.uint16).astype(np.uint64), step) % 255 + 1


def concat_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated symbols and start offsets. Each text ends with a 0 sentinel that stops its walks."""
    padded_lengths = pc.utf8_length(texts).to_numpy().astype(np.int64) + 1
    starts = np.cumsum(padded_lengths) - padded_lengths
    symbols = np.zeros(padded_lengths.sum(), np.int16)
    for start, padded_length, text in zip(starts, padded_lengths, texts):
        symbols[start : start + padded_length - 1] = hash_characters(text.as_py())
    return symbols, starts


def advance_walks(
    symbols: np.ndarray, positions: np.ndarray, multipliers: np.ndarray
) -> None:
    """Update ``positions``, of shape (walks, texts), in place by running one step per row of ``multipliers``."""
    if positions.size >= _SMALL_WALK_COUNT:
        products = np.empty(positions.shape, np.int16)
        for step_multipliers in multipliers[:, :, None]:
            # Positions are always in range, but clip mode lets NumPy skip a bounds check and a copy.
            symbols.take(positions, out=products, mode="clip")
            products *= step_multipliers
            positions += products < 0
        return
    symbol_view = memoryview(symbols)
    for walk, walk_multipliers in enumerate(multipliers.T.tolist()):
        for text_idx, position in enumerate(positions[walk].tolist()):
            for multiplier in walk_multipliers:
                if symbol_view[position] * multiplier & 0x8000:
                    position += 1
            positions[walk, text_idx] = position


def _splitmix64(values: np.ndarray, stream: int) -> np.ndarray:
    """Hash the values with SplitMix64. Unlike NumPy's generators, its output is stable across versions."""
    mixed = (
        values + np.uint64((stream * 0xD1342543DE82EF95 + 1) % 2**64)
    ) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31
