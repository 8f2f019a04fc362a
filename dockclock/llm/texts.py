"""Word and span utilities, and Arrow UDF wrappers that process text in size-limited batches."""

from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Tokenises on ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_BATCH_BYTES = 2**20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the whitespace-separated words in the text."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def lower_ascii(text: Column) -> Column:
    """Lowercase only A to Z, using ``lower`` as a fast path for pure ASCII text."""
    fallback = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        fallback
    )


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices that each total under ``limit``, excluding their last item."""
    _, starts = np.unique((np.cumsum(sizes) - sizes) // limit, return_index=True)
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(sizes)])


def batched_text_udf(
    func: Callable[..., list], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a batch function.

    ``func`` takes one list per column, texts first, and returns a list of results. Null texts are
    passed as empty strings, and invalid UTF-8 is replaced with U+FFFD. Only about a megabyte of
    text is converted to Python objects at a time.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        texts, *other_columns = columns
        encoded = texts.fill_null("").cast(pa.large_binary())
        results = []
        for batch_slice in batch_slices(
            pc.binary_length(encoded).to_numpy(), MAX_BATCH_BYTES
        ):
            decoded = [
                data.decode(errors="replace")
                for data in encoded[batch_slice].to_pylist()
            ]
            values = func(
                decoded, *(column[batch_slice].to_pylist() for column in other_columns)
            )
            results.append(pa.array(values, arrow_type))
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(apply_in_batches, spark_type)


def scalar_text_udf(func: Callable, result_type: str) -> Callable[..., Column]:
    """Like :func:`batched_text_udf`, but call ``func`` per row with its text and other values."""
    return batched_text_udf(lambda *columns: list(map(func, *columns)), result_type)


def _mask(text: str, spans: list[dict] | None) -> str:
    parts, cursor = [], 0
    for span in sorted(spans or (), key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each (kind, start, end) span with ``[KIND]``. Overlapping spans share one mask."""
    return F.when(text.isNotNull(), scalar_text_udf(_mask, "string")(text, spans))
