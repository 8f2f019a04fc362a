"""Secret scanning: high-recall regexes find candidates, and a random forest removes false positives.

The forest (Saha et al., 2020) uses a candidate's length, character class transitions, dictionary
coverage, and the log-odds of its path and context words as learned from labelled findings.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockclock.llm.frames import (
    join_results,
    document_key,
    sample_by_hash,
    unique_column_name,
)
from dockclock.llm.texts import scalar_text_udf

# Each pattern captures a candidate: the body of a private key, an assigned value or the password
# of a URL, and any long token.
_CANDIDATE_PATTERNS = (
    re.compile(
        r"PRIVATE KEY-----\s++([A-Za-z0-9+/=]{16,}+(?:\r?\n[A-Za-z0-9+/=]++)*+)"
    ),
    re.compile(r"""[:=](?!//)[ \t]{0,4}(?:["']([^\s"']{8,}+)|([^\s"'@,;&]{8,}+))"""),
    re.compile(r"(?a)(?<![\w+/-])([\w+/-]{20,}+(?:\.[\w-]{10,}+)*+={0,2})"),
)
_IDENTIFIER_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_CHARACTER_CLASSES = "aA0_"
_CONTEXT_CHARS = 64
_WORD_LENGTHS = range(12, 2, -1)
_MIN_FINDINGS = 5


class Lexicon(NamedTuple):
    """Dictionary ``words``, and the log-odds of a secret for each (role, word) context feature."""

    words: frozenset[str]
    odds: dict[tuple[str, str], float]


class SecretModel(NamedTuple):
    """A fitted secret classifier. If ``forest`` is None, every candidate counts as a secret."""

    lexicon: Lexicon
    forest: RandomForestClassificationModel | None


def find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield candidate secret spans, resolving overlaps by earliest start, then longest match."""
    matches = (
        match for pattern in _CANDIDATE_PATTERNS for match in pattern.finditer(text)
    )
    last_end = 0
    for start, end in sorted(
        (m.span(m.lastindex) for m in matches), key=lambda s: (s[0], -s[1])
    ):
        if start >= last_end:
            last_end = end
            yield start, end


def _split_identifiers(text: str) -> list[str]:
    return [part.lower() for part in _IDENTIFIER_PART.findall(text)]


def _extract_context_words(
    before: str, after: str, path: str | None
) -> dict[str, list[str]]:
    preceding_words = _split_identifiers(before)
    return {
        "nearest": preceding_words[-1:],
        "before": preceding_words[-3:],
        "after": _split_identifiers(after)[:2],
        "path": _split_identifiers(path or ""),
    }


def _character_class(character: str) -> str:
    if character.isalpha():
        return "A" if character.isupper() else "a"
    return "0" if character.isdigit() else "_"


def _dictionary_coverage(value: str, words: frozenset[str]) -> float:
    """Return the fraction of ``value`` covered by dictionary words, using greedy longest match."""
    covered = 0
    for part in _split_identifiers(value):
        pos = 0
        while pos + _WORD_LENGTHS[-1] <= len(part):
            word = next(
                (w for n in _WORD_LENGTHS if (w := part[pos : pos + n]) in words), ""
            )
            covered += len(word)
            pos += len(word) or 1
    return covered / len(value)


def _extract_features(
    lexicon: Lexicon, before: str, value: str, after: str, path: str | None
) -> list:
    length = len(value)
    entropy = -sum(
        count / length * math.log2(count / length) for count in Counter(value).values()
    )
    transitions = Counter(pairwise(map(_character_class, value)))
    features = [float(length), entropy, _dictionary_coverage(value, lexicon.words)]
    features += [
        transitions[src, dst] / length
        for src in _CHARACTER_CLASSES
        for dst in _CHARACTER_CLASSES
    ]
    for role, words in _extract_context_words(before, after, path).items():
        log_odds = [0.0, *(lexicon.odds.get((role, word), 0.0) for word in words)]
        features += [max(log_odds), min(log_odds)]
    return features


def _candidates(lexicon: Lexicon, text: str, path: str | None) -> list[tuple]:
    candidates = []
    for start, end in find_candidate_spans(text):
        before = text[max(start - _CONTEXT_CHARS, 0) : start]
        after = text[end : end + _CONTEXT_CHARS]
        candidates.append(
            (
                start,
                end,
                _extract_features(lexicon, before, text[start:end], after, path),
            )
        )
    return candidates


def _build_lexicon(findings: list, dictionary: Iterable[str]) -> Lexicon:
    word_counts = Counter()
    context_counts = {True: Counter(), False: Counter()}
    for before, value, after, path, is_secret in findings:
        word_counts.update(
            set(_split_identifiers(f"{before} {after} {'' if is_secret else value}"))
        )
        context = _extract_context_words(before, after, path).items()
        context_counts[is_secret].update(
            {(role, word) for role, words in context for word in words}
        )
    log_odds = {
        feature: math.log(
            (context_counts[True][feature] + 2) / (context_counts[False][feature] + 2)
        )
        for feature, count in (context_counts[True] + context_counts[False]).items()
        if count >= _MIN_FINDINGS
    }
    frequent_words = (
        word for word, count in word_counts.items() if count >= _MIN_FINDINGS
    )
    return Lexicon(
        frozenset(frequent_words).union(map(str.lower, dictionary)), log_odds
    )


def train_secret_model(
    findings: DataFrame,
    dictionary: Iterable[str] = (),
    max_findings: int = 20_000,
    trees: int = 40,
) -> SecretModel:
    """Fit the classifier on labelled findings: ``text``, ``path``, ``start``, ``end``, ``is_secret``.

    Training samples at most ``max_findings``, each with 64 characters of context on either side.
    Frequent words in the sample are added to ``dictionary``. Findings with an empty span, or a null
    in any column but ``path``, are ignored. No forest is trained unless both classes are present.
    """
    labelled = findings.filter("start >= 0 AND is_secret IS NOT NULL").selectExpr(
        f"right(left(text, start), {_CONTEXT_CHARS}) AS before",
        "substr(text, start + 1, end - start) AS value",
        f"substr(text, end + 1, {_CONTEXT_CHARS}) AS after",
        "path",
        "boolean(is_secret)",
    )
    rows = sample_by_hash(
        labelled.filter("value != ''"), max_findings, *labelled.columns
    ).collect()
    lexicon = _build_lexicon(rows, dictionary)
    if len({row.is_secret for row in rows}) < 2:
        return SecretModel(lexicon, None)
    examples = {
        "features": [_extract_features(lexicon, *row[:4]) for row in rows],
        "label": [float(row.is_secret) for row in rows],
    }
    train_df = findings.sparkSession.createDataFrame(pa.table(examples))
    # Bagging samples per partition, so a single partition gives the same forest on any cluster.
    train_df = train_df.coalesce(1).withColumn("features", array_to_vector("features"))
    classifier = RandomForestClassifier(
        numTrees=trees, maxDepth=8, featureSubsetStrategy="onethird", seed=0
    )
    return SecretModel(lexicon, classifier.fit(train_df))


def score_candidates(docs: DataFrame, model: SecretModel, path: str) -> DataFrame:
    """Return one row per candidate: document ``key``, ``path``, ``start``, ``end`` and ``score``."""
    candidates_udf = scalar_text_udf(
        partial(_candidates, model.lexicon),
        "array<struct<start: int, end: int, features: array<double>>>",
    )
    path_col = F.col(path).cast("string").alias("path")
    texts = docs.select(document_key().alias("key"), path_col, "text")
    candidates = texts.select("key", "path", F.inline(candidates_udf("text", "path")))
    score = F.lit(1.0)
    if model.forest is not None:
        vectors = candidates.withColumn("features", array_to_vector("features"))
        candidates = model.forest.transform(vectors)
        score = vector_to_array("probability")[1]
    return candidates.select("key", "path", "start", "end", score.alias("score"))


def scan_secrets(
    docs: DataFrame, model: SecretModel, path: str = "source", threshold: float = 0.5
) -> DataFrame:
    """Add ``n_candidates`` and ``secret_spans``: (start, end, kind, score), sorted by start.

    Offsets are in code points, end exclusive; pass the spans to ``texts.mask_spans`` to redact.
    ``path`` names the column holding each text's source path. ``threshold`` is inclusive.

    Null and empty texts have no candidates, and long texts are scanned in full. A null path is
    treated as empty. Every input row is returned, including those with null or duplicate ids.
    Empty input returns an empty DataFrame.
    """
    temp_col = unique_column_name(docs, "candidates")
    fields = F.struct("start", "end", F.lit("secret").alias("kind"), "score", "path")
    scored = score_candidates(docs, model, path).groupBy("key")
    scored = scored.agg(F.array_sort(F.collect_set(fields)).alias(temp_col))
    row_candidates = F.filter(
        temp_col, lambda span: span.path.eqNullSafe(F.col(path).cast("string"))
    )
    secrets = F.filter(row_candidates, lambda span: span.score >= threshold)
    output_cols = {
        "n_candidates": F.size(row_candidates).cast("bigint"),
        "secret_spans": F.transform(secrets, lambda span: span.dropFields("path")),
    }
    return (
        join_results(docs, scored, **{temp_col: F.array()})
        .withColumns(output_cols)
        .drop(temp_col)
    )
