"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Documents and benchmark items are fingerprinted by the minimum k-gram hash of every sliding window.
A passage of ``span`` words contains a full window, so both sides select the same fingerprint inside
it and the fingerprint join has no false negatives. Each match is then extended word by word, which
makes the result exact despite hash collisions. All steps use native Spark expressions.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockclock.llm.frames import join_results, document_key, filter_by_key, stored
from dockclock.llm.texts import lower_ascii, text_or_empty
from dockclock.operators.keyed import fits_broadcast
from dockclock.operators.skew import join_salted

# Words are delimited by any non-alphanumeric ASCII character. The delimiters are listed individually
# because Java regex uses a lookup table for single characters but checks ranges sequentially.
ALNUM_WORD_PATTERN = "[^{}]+".format(
    "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
)

# The low bits of each hash store the k-gram's offset within its chunk, so a single ``least`` finds
# both a window's minimum hash and its leftmost position.
_OFFSET_BITS = 10
_CHUNK_WORDS = 1 << _OFFSET_BITS


def _words() -> Column:
    return F.regexp_extract_all(
        lower_ascii(text_or_empty()), F.lit(ALNUM_WORD_PATTERN), 0
    ).alias("words")


def _split_into_chunks(df: DataFrame, span: int) -> DataFrame:
    """Split ``words`` into overlapping chunks so that every span is fully contained in one chunk."""
    stride = _CHUNK_WORDS - span + 1
    return df.selectExpr(
        "* EXCEPT (words)",
        f"""inline(transform(
            sequence(0, greatest(size(words) - {span}, 0), {stride}),
            at -> named_struct('offset', at, 'words', slice(words, at + 1, {_CHUNK_WORDS}))))""",
    )


def _sliding_window_sql(array: str, width: int, expression: str) -> str:
    """Build SQL that applies ``expression`` to each window of ``width`` elements starting at ``at``."""
    elements = ", ".join(f"get({array}, at + {offset})" for offset in range(width))
    positions = f"sequence(0, greatest(size({array}) - {width}, 0))"
    return f"transform({positions}, at -> {expression.format(elements)})"


def _winnow(df: DataFrame, window_sizes: dict[int, int], span: int) -> DataFrame:
    """Return each ``fingerprint`` and its position ``at`` in its chunk, for each k and window size."""
    hash_exprs, min_exprs = [], []
    for gram, window_size in window_sizes.items():
        hash_col = f"hashes_{gram}"
        hash_sql = _sliding_window_sql(
            "words", gram, f"shiftleft(xxhash64({{}}), {_OFFSET_BITS}) | at"
        )
        hash_exprs.append(f"{hash_sql} AS {hash_col}")
        min_exprs.append(
            _sliding_window_sql(hash_col, window_size, "least({})")
            if window_size > 1
            else hash_col
        )
    return (
        _split_into_chunks(df, span)
        .selectExpr("*", *hash_exprs)
        .selectExpr(
            "*", f"explode(array_distinct(concat({', '.join(min_exprs)}))) AS minimum"
        )
        .selectExpr(
            *df.columns,
            "offset",
            f"int(minimum & {_CHUNK_WORDS - 1}) AS at",
            f"shiftrightunsigned(minimum, {_OFFSET_BITS}) AS fingerprint",
        )
    )


def _with_context(fingerprints: DataFrame, span: int) -> DataFrame:
    """Add the context words needed to extend a match: ``behind`` (in reverse order) and ``ahead``."""
    return fingerprints.selectExpr(
        "* EXCEPT (words, offset, at)",
        "offset + at AS place",
        f"reverse(slice(words, greatest(at - {span}, 0) + 1, least(at, {span}))) AS behind",
        f"slice(words, at + 1, {span}) AS ahead",
    )


def _prefilter_by_bitmap(
    fingerprints: DataFrame, index: DataFrame, filter_bits: int
) -> DataFrame:
    """Filter out most fingerprints that are not in the index before the shuffle.

    The index is hashed into a fixed-size bitmap, so the broadcast is bounded for any index size.
    """
    bucket = F.expr(f"fingerprint % {filter_bits:d} div 64").alias("cell")
    bit_mask = F.expr("shiftleft(1L, int(fingerprint % 64))")
    bitmap = index.groupBy(bucket).agg(F.bit_or(bit_mask).alias("bits"))
    return (
        fingerprints.select("*", bucket)
        .join(F.broadcast(bitmap), "cell")
        .filter(F.col("bits").bitwiseAND(bit_mask) != 0)
        .drop("cell", "bits")
    )


def _join_on_fingerprint(candidates: DataFrame, index: DataFrame) -> DataFrame:
    """Join on the fingerprint, which is a skewed key when many documents quote the same item."""
    if fits_broadcast(index):
        return candidates.join(F.broadcast(index), "fingerprint")
    return join_salted(stored(candidates), index, ["fingerprint"])


def _common_prefix_length(context_col: str) -> str:
    matches_sql = f"zip_with({context_col}, item_{context_col}, (ours, theirs) -> ours <=> theirs)"
    return f"int(array_position(array_append({matches_sql}, false), false)) - 1"


def find_shared_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    span: int = 10,
    gram: int = 6,
    filter_bits: int = 2**26,
) -> DataFrame:
    """Return the document ``key``, ``item_id`` and word range ``start`` to ``end`` of each match.

    Passages may overlap. Their union covers exactly the words that belong to a match of ``span``
    consecutive words of an item, or of an entire shorter item. ``gram`` and ``filter_bits`` only
    affect performance.
    """
    if not 1 <= gram <= span <= _CHUNK_WORDS // 2:
        raise ValueError(f"need 1 <= gram <= span <= {_CHUNK_WORDS // 2}")
    items = benchmark.select("item_id", _words()).filter("size(words) > 0")
    items = items.selectExpr(
        "*",
        f"least(size(words), {span}) AS needed",
        f"least(size(words), {gram}) AS gram",
    )
    # Short items need smaller k-grams or windows. This collects one row per k, at most ``gram`` rows.
    min_lengths = sorted(items.groupBy("gram").agg(F.min("needed")).collect()) or [
        (gram, span)
    ]
    window_sizes = {k: min_length - k + 1 for k, min_length in min_lengths}
    item_fingerprints = (
        _winnow(items.filter(f"gram = {k}"), {k: w}, span)
        for k, w in window_sizes.items()
    )
    index = stored(
        _with_context(reduce(DataFrame.union, item_fingerprints), span)
        .withColumnsRenamed({"behind": "item_behind", "ahead": "item_ahead"})
        .drop("gram", "place")
        .distinct()
    )
    fingerprints = _winnow(
        docs.select(document_key().alias("key"), _words()), window_sizes, span
    )
    candidates = _with_context(
        _prefilter_by_bitmap(fingerprints, index, filter_bits), span
    )
    return (
        _join_on_fingerprint(candidates, index)
        .selectExpr(
            "key",
            "item_id",
            "needed",
            f"place - ({_common_prefix_length('behind')}) AS start",
            f"place + {_common_prefix_length('ahead')} AS end",
        )
        .filter("end - start >= needed")
        .drop("needed")
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans`` and the sorted ``item_ids`` to each document.

    ``benchmark`` has ``item_id`` and ``text``; ``options`` are passed to :func:`find_shared_passages`.
    Spans are zero-based, end-exclusive word ranges. Adjacent and overlapping spans are merged.

    Null and empty texts have no words, and long texts are not truncated. Every input row is
    returned, including rows with a null or duplicate id. An item with a null id still matches words
    but is omitted from ``item_ids``, and a duplicate item is listed once. An empty benchmark
    produces no matches.
    """
    hit_positions_sql = (
        "array_sort(array_distinct(flatten(collect_set(sequence(start, end - 1)))))"
    )
    hits = (
        find_shared_passages(docs, benchmark, **options)
        .groupBy("key")
        .agg(
            F.expr(f"{hit_positions_sql} AS hit"),
            F.array_sort(F.collect_set("item_id")).alias("ids"),
        )
        .selectExpr(
            "key",
            "ids AS item_ids",
            "bigint(size(hit)) AS n_hit",
            """zip_with(
                filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1),
                filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1),
                (head, tail) -> named_struct('start', head, 'end', tail + 1)) AS hit_spans""",
        )
    )
    with_counts = docs.withColumn(
        "n_words",
        F.regexp_count(text_or_empty(), F.lit(ALNUM_WORD_PATTERN)).cast("bigint"),
    )
    return join_results(
        with_counts, hits, n_hit=F.lit(0), hit_spans=F.array(), item_ids=F.array()
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the rows, unchanged, for which :func:`find_contamination` finds no match."""
    contaminated_keys = (
        find_shared_passages(docs, benchmark, **options).select("key").distinct()
    )
    return filter_by_key(docs, stored(contaminated_keys), "anti")
