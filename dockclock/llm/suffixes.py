"""Repeated-passage deduplication with a sparse suffix array (Grabowski and Raniszewski, 2015).

Every window of ``min_words`` words selects its *minimiser*, the k-gram with the smallest hash. Only
suffixes that start at a minimiser are sampled, about one in fifteen. Identical windows select the
same k-gram, the suffix's *head*, so their suffixes sort next to each other. A suffix's *reach* is
the word span covered by all windows that select it.

1. Sort suffixes by their head and reach fingerprints. Adjacent suffixes with the same reach are
   resolved as duplicates without shuffling any words, which covers the interior of long duplicates.
2. Sort suffixes that share only a head by their words, forwards and then backwards. Compare
   adjacent suffixes to extend each match to the right and to the left.
3. Compare the windows inside the extended matches to verify them and find their first occurrence.

Both sorts use range partitioning, so even a passage shared by a third of the corpus is spread over
many tasks. A suffix whose neighbour is in another batch is conservatively kept as a candidate.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dockclock.llm.frames import (
    join_results,
    document_key,
    unique_column_name,
    stored,
    expand_struct,
)
from dockclock.llm.texts import WORD_PATTERN, scalar_text_udf
from dockclock.operators.keyed import broadcast_if_small

_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64(2**32 - 1)
_WORD = re.compile(WORD_PATTERN)

_SUFFIXES_TYPE = (
    "array<struct<head: bigint, reach: bigint, at: int, start: int, end: int>>"
)
_CONTEXTS_TYPE = "array<struct<head: bigint, at: int, ahead: binary, behind: binary>>"
_RESULT_SCHEMA = """n_words bigint, n_repeated_words bigint, n_removed_words bigint,
    repeated_spans array<struct<start: int, end: int>>,
    removed_spans array<struct<start: int, end: int>>, deduplicated_text string"""


def _hash_words(text: str) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, text.encode().split()), np.uint64)


class _RollingHash:
    """Karp-Rabin fingerprints for arbitrary ranges of a sequence of word hashes."""

    def __init__(self, words: np.ndarray):
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(
            words * np.full(len(words), _HASH_BASE, np.uint64).cumprod(),
            out=self.sums[1:],
        )
        self.inverse_powers = np.full(
            len(words), pow(_HASH_BASE, -1, 2**64), np.uint64
        ).cumprod()

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (
            (self.sums[ends] - self.sums[starts]) * self.inverse_powers[starts]
        ).view(np.int64)


def find_minimisers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, taking the leftmost on ties."""
    minima = hashes.view(np.uint64) & ~_POSITION_MASK | np.arange(
        len(hashes), dtype=np.uint64
    )
    width = 1
    while step := min(width, window_size - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return (minima & _POSITION_MASK).astype(np.int64)


def _sample_suffixes(min_words: int, head_words: int, text: str) -> list[tuple]:
    words = _hash_words(text)
    if len(words) < min_words:
        return []
    hasher = _RollingHash(words)
    positions = np.arange(len(words) - head_words + 1)
    heads = hasher.of(positions, positions + head_words)
    minimisers = find_minimisers(heads, min_words - head_words + 1)
    boundaries = np.flatnonzero(minimisers[1:] != minimisers[:-1]) + 1
    starts = np.concatenate(([0], boundaries))
    ends = np.concatenate((boundaries, [len(minimisers)])) + min_words - 1
    columns = (
        heads[minimisers[starts]],
        hasher.of(starts, ends),
        minimisers[starts],
        starts,
        ends,
    )
    return list(zip(*(column.tolist() for column in columns), strict=True))


def _compare_fingerprints(suffixes: pa.RecordBatch) -> pa.RecordBatch:
    """Flag sorted suffixes by comparing adjacent fingerprints, and drop unflagged ones.

    ``copy`` marks a duplicate of the previous suffix, ``copied`` the first in a run of duplicates,
    and ``unsettled`` a suffix that still needs a word-level comparison.
    """

    def equals_previous(name: str) -> np.ndarray:
        values = suffixes[name].to_numpy()
        return np.append(False, values[1:] == values[:-1])

    # Duplicate input rows count as one document, so they must not match each other.
    suffixes = suffixes.filter(~(equals_previous("document") & equals_previous("at")))
    same_head = equals_previous("head")
    is_copy = same_head & equals_previous("reach")
    is_original = ~is_copy & np.append(is_copy[1:], False)
    group_ids = np.cumsum(~same_head) - 1
    is_ambiguous = np.bincount(group_ids, ~is_copy) > 1
    is_ambiguous[[0, -1]] = True
    is_unresolved = ~is_copy & is_ambiguous[group_ids]
    columns = {name: suffixes[name] for name in ("key", "head", "at", "start", "end")}
    flags = {"copy": is_copy, "copied": is_original, "unsettled": is_unresolved}
    return pa.record_batch(columns | flags).filter(
        is_copy | is_original | is_unresolved
    )


def _extract_contexts(text: str, suffixes: list[dict]) -> list[tuple]:
    """Split each suffix's reach at its position into right and reversed left word hashes."""
    words = _hash_words(text)
    return [
        (
            head,
            position,
            words[position:end].tobytes(),
            words[start:position][::-1].tobytes(),
        )
        for head, position, start, end in map(dict.values, suffixes)
    ]


def _longest_common_prefixes(sequences: list[bytes]) -> list[int]:
    """Return each sequence's longest common prefix length, in words, with a sorted neighbour."""
    lcp = [0] * len(sequences)
    for i, j in pairwise(sorted(range(len(sequences)), key=sequences.__getitem__)):
        size = min(len(sequences[i]), len(sequences[j]))
        diff_bits = int.from_bytes(sequences[i][:size]) ^ int.from_bytes(
            sequences[j][:size]
        )
        prefix_length = (8 * size - diff_bits.bit_length()) // 64
        lcp[i], lcp[j] = max(lcp[i], prefix_length), max(lcp[j], prefix_length)
    return lcp


def _extend_matches(min_words: int, suffixes: pa.RecordBatch) -> pa.RecordBatch:
    """Extend each sorted suffix's match in both directions and return the windows inside it."""
    heads, right_contexts, left_contexts = (
        suffixes[name].to_pylist() for name in ("head", "ahead", "behind")
    )
    left_lengths, right_lengths = [], []
    for head, rows in groupby(range(len(heads)), heads.__getitem__):
        rows = list(rows)
        for lengths, contexts in (
            (left_lengths, left_contexts),
            (right_lengths, right_contexts),
        ):
            words = [contexts[row] for row in rows]
            at_batch_boundary = head in (heads[0], heads[-1])
            lengths += (
                [len(seq) // 8 for seq in words]
                if at_batch_boundary
                else _longest_common_prefixes(words)
            )
    matches = []
    for left, n_left, right, n_right in zip(
        left_contexts, left_lengths, right_contexts, right_lengths, strict=True
    ):
        matches.append(np.frombuffer(left, np.uint64, n_left)[::-1])
        matches.append(np.frombuffer(right, np.uint64, n_right))
    lengths = np.add(left_lengths, right_lengths)
    window_counts = np.maximum(lengths - min_words + 1, 0)
    rows = np.repeat(np.arange(len(heads)), window_counts)
    offsets = np.arange(len(rows)) - (np.cumsum(window_counts) - window_counts)[rows]
    starts = (np.cumsum(lengths) - lengths)[rows] + offsets
    return pa.record_batch(
        {
            "key": suffixes["key"].take(rows),
            "head": suffixes["head"].take(rows),
            "window": _RollingHash(np.concatenate(matches)).of(
                starts, starts + min_words
            ),
            "start": (
                (suffixes["at"].to_numpy() - left_lengths)[rows] + offsets
            ).astype(np.int32),
        }
    )


def _map_sorted_batches(
    df: DataFrame, sort_columns: list[str], batch_fn, output_schema: str
) -> DataFrame:
    """Globally sort a materialised DataFrame and apply ``batch_fn`` to each Arrow batch."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (batch_fn(batch) for batch in batches if batch.num_rows)

    sorted_df = df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
    key_type = df.schema["key"].dataType.simpleString()
    return sorted_df.withColumn("document", F.xxhash64("key")).mapInArrow(
        map_batches, f"key {key_type}, {output_schema}"
    )


def _marks(texts: DataFrame, min_words: int, head_words: int) -> DataFrame:
    """Run the three matching steps and return lists of word positions per document ``key``."""
    sample_suffixes_udf = scalar_text_udf(
        partial(_sample_suffixes, min_words, head_words), _SUFFIXES_TYPE
    )
    flagged_suffixes = _map_sorted_batches(
        stored(texts.select("key", F.inline(sample_suffixes_udf("text")))),
        ["head", "reach", "key", "at"],
        _compare_fingerprints,
        "head long, at int, start int, end int, copy boolean, copied boolean, unsettled boolean",
    )
    fingerprint_matches = stored(
        flagged_suffixes.repartition("key")
        .groupBy("key")
        .agg(
            F.expr("collect_list(if(copy, array(start, end), NULL)) AS copies"),
            F.expr("collect_list(if(copied, array(start, end), NULL)) AS originals"),
            F.expr(
                "collect_set(if(unsettled, struct(head, at, start, end), NULL)) AS unsettled"
            ),
        )
    )
    unresolved_suffixes = fingerprint_matches.filter("size(unsettled) > 0").select(
        "key", "unsettled"
    )
    unresolved_docs = texts.join(broadcast_if_small(unresolved_suffixes), "key")
    contexts = F.inline(
        scalar_text_udf(_extract_contexts, _CONTEXTS_TYPE)("text", "unsettled")
    )
    windows = _map_sorted_batches(
        stored(unresolved_docs.select("key", contexts)),
        ["head", "key", "at"],
        partial(_extend_matches, min_words),
        "head long, window long, start int",
    )
    windows = stored(windows)
    # Emit only first occurrences to avoid joining a frequent window back to all its occurrences.
    first_occurrences = windows.groupBy("head", "window").agg(
        F.expr("min(struct(key, start)) AS first"),
        F.expr("min(struct(key, start)) != max(struct(key, start)) AS recurs"),
    )
    occurrences = windows.selectExpr("key", "start", "boolean(NULL) AS recurs").union(
        first_occurrences.select("first.*", "recurs")
    )
    window_matches = occurrences.groupBy("key").agg(
        F.expr("collect_set(if(recurs IS NULL, start, NULL)) AS compared"),
        F.expr("collect_list(if(recurs, start, NULL)) AS first_of_many"),
        F.expr("collect_list(if(NOT recurs, start, NULL)) AS unique"),
    )
    return fingerprint_matches.drop("unsettled").join(window_matches, "key", "left")


def _merge_spans(spans: list) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """Remove the given word spans and their trailing whitespace from the text."""
    offsets = [word.start() for word in _WORD.finditer(text)] + [len(text)]
    bounds = [
        0,
        *(offsets[word_index] for span in spans for word_index in span),
        len(text),
    ]
    return "".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )


def _build_result(min_words: int, text: str, marks: dict | None) -> tuple:
    repeated, removed = [], []
    if marks:
        repeated_starts = set(marks["compared"] or ()).difference(marks["unique"] or ())
        removed_starts = repeated_starts.difference(marks["first_of_many"] or ())
        matched_spans = marks["copies"] + marks["originals"]
        repeated = _merge_spans(
            matched_spans + [[start, start + min_words] for start in repeated_starts]
        )
        removed = _merge_spans(
            marks["copies"] + [[start, start + min_words] for start in removed_starts]
        )
    word_counts = (
        sum(end - start for start, end in spans) for spans in (repeated, removed)
    )
    deduplicated_text = _remove_spans(text, removed) if removed else None
    return (
        len(text.encode().split()),
        *word_counts,
        repeated,
        removed,
        deduplicated_text,
    )


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, head_words: int | None = None
) -> DataFrame:
    """Deduplicate passages of at least ``min_words`` words, within and across documents.

    Adds ``n_words``; ``repeated_spans``, covering all occurrences; ``removed_spans``, covering all
    but the first by id and position; the word counts of both; and ``deduplicated_text``. Spans are
    zero-based, end-exclusive word offsets. Words are compared case-sensitively by 64-bit hash.
    ``head_words`` only affects performance: shorter heads sample fewer suffixes, but more of them
    share a head by chance.

    Null, empty and short texts have no spans and are unchanged; long texts are searched in full.
    Null ids sort last, and ties on id are broken by a hash of the text. Rows with the same id and
    text count as one document and get the same result. Empty input produces empty output.
    """
    head_words = head_words or max(2 * min_words // 5, 1)
    if not 1 <= head_words <= min_words:
        raise ValueError("need 1 <= head_words <= min_words")
    marks_col = unique_column_name(docs, "marks")
    marks = _marks(
        docs.select(document_key().alias("key"), "text"), min_words, head_words
    )
    marks = marks.selectExpr("key", f"struct(* EXCEPT (key)) AS {marks_col}")
    result = scalar_text_udf(partial(_build_result, min_words), _RESULT_SCHEMA)(
        "text", marks_col
    )
    result_df = expand_struct(
        join_results(docs, marks, **{marks_col: F.lit(None)}), result
    ).drop(marks_col)
    return result_df.withColumn(
        "deduplicated_text", F.coalesce("deduplicated_text", "text")
    )
