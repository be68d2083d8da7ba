"""Replace PII with keyed, format-preserving pseudonyms.

A value is replaced only if it passes checksum, range or date validation, and its pseudonym passes the same checks. The
one exception is an unbroken run of 16 digits, which is treated as a mistyped card number if it fails the checksum. A
pseudonym depends only on the key and the value, not on formatting or context, so mentions of the same card or date stay
linked across the corpus without a lookup table or a shuffle. Length is preserved unless the value contains a month
name.

Anyone with the key can reverse the replacement. Names and street addresses have no format to validate and are not
detected.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from product_signals.llm.documents import get_unused_column_name
from product_signals.llm.feistel import Permuter
from product_signals.llm.personal_formats import PII_TYPES
from product_signals.llm.workers import ship_package

MIN_KEY_BYTES = 16

# (PII type, start offset, end offset, replacement text)
Replacement = tuple[str, int, int, str]

_PII_PATTERN = re.compile(
    "|".join(f"(?P<{name}>{pii_type.pattern})" for name, pii_type in PII_TYPES.items())
)
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace the PII in ``text`` and add ``pii_spans`` with the ``kind``, ``start`` and ``end`` of each replacement.

    ``kind`` is a key of ``PII_TYPES``. Offsets are in code points and refer to the new text. Null texts and texts
    without PII are unchanged and have no spans. Rows are processed independently, regardless of their ids. Other
    columns pass through, but an existing ``pii_spans`` is overwritten. Empty input produces empty output.
    """
    permuter = _create_permuter(key, 1)

    def pseudonymise_batch(texts: pa.Array) -> pa.Array:
        # Cheap prefilter: every PII type contains a digit or an at sign, and most prose has neither.
        may_contain_pii = pc.match_substring_regex(texts, "[0-9@]").fill_null(False)
        spans: list[list[tuple]] = [[] for _ in range(len(texts))]
        new_texts = []
        for row_index in pc.indices_nonzero(may_contain_pii).to_pylist():
            text = texts[row_index].as_py()
            new_text, spans[row_index] = _apply_replacements(
                text, _find_replacements(text, permuter)
            )
            new_texts.append(new_text)
        texts = pc.replace_with_mask(
            texts, may_contain_pii, pa.array(new_texts, texts.type)
        )
        return pa.StructArray.from_arrays(
            [texts, pa.array(spans, _SPANS_TYPE)], ["text", "spans"]
        )

    ship_package(docs.sparkSession)
    pseudonymise_udf = F.arrow_udf(
        pseudonymise_batch,
        "text string, spans array<struct<kind: string, start: long, end: long>>",
    )
    result_col = get_unused_column_name(docs, "result")
    result_df = docs.withColumn(
        result_col, pseudonymise_udf(F.col("text").cast("string"))
    )
    return result_df.withColumns(
        {"text": F.col(result_col).text, "pii_spans": F.col(result_col).spans}
    ).drop(result_col)


def restore(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse ``pseudonymise``, given its output and the same key."""
    permuter = _create_permuter(key, -1)

    def restore_text(text: str, spans: Sequence[dict]) -> str:
        span_values = (span.values() for span in spans)
        replacements = (
            (kind, start, end, PII_TYPES[kind].replace(text[start:end], permuter))
            for kind, start, end in span_values
        )
        return _apply_replacements(text, replacements)[0]

    def restore_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                restore_text(text, row_spans) if row_spans else text
                for text, row_spans in rows
            ],
            texts.type,
        )

    ship_package(docs.sparkSession)
    return docs.withColumn(
        "text", F.arrow_udf(restore_batch, "string")("text", "pii_spans")
    ).drop("pii_spans")


def _create_permuter(key: bytes, direction: int) -> Permuter:
    if len(key) < MIN_KEY_BYTES:
        raise ValueError(f"a pseudonym key needs at least {MIN_KEY_BYTES} bytes")
    return Permuter(key, direction)


def _find_replacements(text: str, permuter: Permuter) -> Iterator[Replacement]:
    """Yield a replacement for each valid PII value, including those that overlap an invalid match."""
    position = 0
    while match := _PII_PATTERN.search(text, position):
        pii_type = PII_TYPES[match.lastgroup]
        start = match.start()
        value = pii_type.trim(match[0])
        if pseudonym := pii_type.replace(value, permuter):
            yield match.lastgroup, start, start + len(value), pseudonym
        position = start + (len(value) if pseudonym else 1)


def _apply_replacements(
    text: str, replacements: Iterable[Replacement]
) -> tuple[str, list[tuple[str, int, int]]]:
    """Apply replacements sorted by position, and return the new text with the kind, start and end of each in it."""
    parts, spans, position, shift = [], [], 0, 0
    for kind, start, end, value in replacements:
        parts += text[position:start], value
        spans.append((kind, start + shift, start + shift + len(value)))
        position = end
        shift = shift + len(value) - (end - start)
    return "".join([*parts, text[position:]]), spans
