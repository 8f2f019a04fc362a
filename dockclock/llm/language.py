"""Language identification by compression (Benedetto, Caglioti and Loreto, 2002).

Each language has a Zstandard raw-content dictionary of sample text. A text is compressed with each
dictionary and assigned to the language that gives the smallest compressed size.
"""

from collections.abc import Mapping
from itertools import groupby
from string import digits, punctuation, whitespace

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dockclock.llm.frames import array_literal, expand_struct
from dockclock.llm.texts import batched_text_udf

UNDETERMINED = "und"
DICTIONARY_BYTES = 2**18

_SNIPPET_WORDS = 16
# Compress long texts in blocks; otherwise matches within the text would outweigh dictionary matches.
_BLOCK_BYTES = 2**13
_NON_LETTER_BYTES = (digits + punctuation + whitespace).encode()
_NON_LETTERS_TO_SPACES = bytes.maketrans(
    _NON_LETTER_BYTES, b" " * len(_NON_LETTER_BYTES)
)


def _words(text: str) -> list[bytes]:
    """Tokenize into lowercase words, dropping digits, punctuation and consecutive duplicate words.

    These carry little information about the language but would bias the compressed sizes.
    """
    return [
        word
        for word, _ in groupby(
            text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split()
        )
    ]


def _build_dictionary(texts: list[str], max_bytes: int) -> bytes:
    """Concatenate distinct snippets in hash order so that no single text fills the dictionary."""
    snippets = {
        b" ".join(words[start : start + _SNIPPET_WORDS])
        for words in map(_words, texts)
        for start in range(0, len(words), _SNIPPET_WORDS)
    }
    return b" ".join(sorted(snippets, key=xxh64_intdigest))[:max_bytes]


def train_dictionaries(
    docs: DataFrame,
    documents_per_language: int = 200,
    dictionary_bytes: int = DICTIONARY_BYTES,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Train a dictionary for each value of ``lang`` from at most ``documents_per_language`` texts.

    Rows with a null language or no letters are ignored. The dictionaries are broadcast, so more
    than ``max_languages`` languages raises ``ValueError``.
    """

    def train_language(group: pa.Table) -> pa.Table:
        sample = group.sort_by("draw")["text"][:documents_per_language]
        content = _build_dictionary(sample.to_pylist(), dictionary_bytes)
        return pa.table({"lang": group["lang"][:1], "content": [content]})

    is_valid = F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    labelled = docs.filter(is_valid).selectExpr(
        "string(lang)",
        "text",
        f"shiftrightunsigned(xxhash64(text), 11) / {2**53} AS draw",
    )
    counts = (
        labelled.groupBy("lang").agg(F.count_distinct("draw")).take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    # Sample the texts with the lowest hashes. Regardless of a language's size, only about twice the
    # required number of distinct texts pass the filter and are shuffled.
    fractions = [
        {"lang": lang, "share": (2 * documents_per_language + 30) / n}
        for lang, n in counts
    ]
    fraction_by_lang = F.map_from_entries(
        array_literal(fractions, "struct<lang: string, share: double>")
    )
    sampled = labelled.filter(
        F.col("draw") < fraction_by_lang[F.col("lang")]
    ).distinct()
    by_language = sampled.withColumn("text", F.make_valid_utf8("text")).groupBy("lang")
    dictionary_rows = by_language.applyInArrow(
        train_language, "lang string, content binary"
    ).collect()
    return {lang: bytes(content) for lang, content in sorted(dictionary_rows)}


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor for which a dictionary match always reduces the output size.

    The fast strategy with a target length disables entropy coding of literals. With entropy coding,
    a short match can cost more than its literals and penalize the matching language.
    """
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=5,
        hash_log=17,
        window_log=20,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _classify(
    dictionaries: dict[str, bytes], min_margin: float, texts: list[str]
) -> list[tuple]:
    compressors = {
        lang: _build_compressor(content) for lang, content in dictionaries.items()
    }

    def classify_text(text: str) -> tuple[str, float, str]:
        if not compressors or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, UNDETERMINED
        data = b" ".join(_words(text))
        blocks = [
            data[start : start + _BLOCK_BYTES]
            for start in range(0, len(data), _BLOCK_BYTES)
        ]
        sizes = sorted(
            (sum(map(len, map(compressor.compress, blocks))), lang)
            for lang, compressor in compressors.items()
        )
        (best_size, best_lang), (second_best_size, _) = sizes[0], sizes[:2][-1]
        margin = 1 - best_size / second_best_size
        return best_lang, margin, best_lang if margin >= min_margin else UNDETERMINED

    return list(map(classify_text, texts))


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.05
) -> DataFrame:
    """Add ``nearest_language``, its ``margin`` and the accepted ``language``.

    The margin, from 0 to 1, is the reduction in compressed size relative to the second-best language.
    Below ``min_margin``, ``language`` is "und". With a tie or a single dictionary the margin is 0,
    and ties are broken by code-point order.

    Each row is classified on its full text alone, so null ids and duplicate rows have no effect.
    Null texts and texts without letters get "und" in both columns and margin 0, as do all texts if
    ``dictionaries`` is empty. Empty input returns an empty DataFrame.
    """
    broadcast_dictionaries = docs.sparkSession.sparkContext.broadcast(
        dict(dictionaries)
    )
    classify_udf = batched_text_udf(
        lambda texts: _classify(broadcast_dictionaries.value, min_margin, texts),
        "nearest_language string, margin double, language string",
    )
    return expand_struct(docs, classify_udf("text"))
