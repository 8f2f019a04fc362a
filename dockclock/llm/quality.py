"""Quality filtering: heuristic rules, followed by line labelling with a linear-chain CRF.

Viterbi decoding labels each line as content or boilerplate, taking adjacent lines into account. A
document is kept if it passes the rules and enough of its words are in content lines.
"""

import operator
import re
from collections import Counter
from functools import partial
from string import ascii_uppercase, digits, punctuation
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockclock.llm import crf
from dockclock.llm.frames import sample_by_hash, expand_struct
from dockclock.llm.texts import batched_text_udf, scalar_text_udf

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

CONTENT, BOILERPLATE = 0, 1

# Phrases typical of legal notices and website boilerplate.
_LEGAL_NOTICE = re.compile(
    rb"copyright|all rights reserved|licen[cs]ed? under|public licen[cs]e|spdx-license"
    rb"|privacy policy|terms of (?:use|service)|accept cookies|click here|skip to content"
)
_NOTICE_WORDS = 25
_SENTENCE_ENDS = tuple(mark.encode() for mark in ".?!\"')”»。？！।")
_UNUSUAL_PUNCTUATION = bytes(set(punctuation.encode()) - set(b".,'\"-"))
_CAPITALS = ascii_uppercase.encode()
_DIGITS = digits.encode()
_TRAINING_CHAIN_LENGTH = 16


class _LineMetrics(NamedTuple):
    words: float
    odd_marks: float
    capitals: float
    digits: float
    stutter: float
    unfinished: float
    duplicate: float
    notice: float


# For each metric, maps a bin's lower bound to its prior log-odds of boilerplate.
_FEATURE_BINS = _LineMetrics(
    words={0: 0.5, 4: -0.5, 12: -1.5, 40: -2},
    odd_marks={0: 0, 0.04: 0.5, 0.08: 3, 0.2: 5},
    capitals={0: 0, 0.25: 1, 0.5: 4},
    digits={0: 0, 0.2: 1, 0.5: 4},
    stutter={0: 0, 0.2: 1, 0.5: 5},
    unfinished={0: -0.5, 1: 1},
    duplicate={0: 0, 1: 6},
    notice={0: 0, 1: 6},
)

_ASSESSMENT_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
    n_repeat_words bigint, base_failed boolean, boilerplate_lines array<int>, content_share double,
    kept boolean"""


def _compute_line_metrics(data: bytes) -> dict[int, _LineMetrics]:
    """Return the metrics of each non-blank line, keyed by line number."""
    metrics, seen = {}, set()
    for line_no, line in enumerate(data.split(b"\n")):
        if words := line.split():
            metrics[line_no] = _LineMetrics(
                words=len(words),
                odd_marks=1
                - len(line.translate(None, _UNUSUAL_PUNCTUATION)) / len(line),
                capitals=1 - len(line.translate(None, _CAPITALS)) / len(line),
                digits=1 - len(line.translate(None, _DIGITS)) / len(line),
                stutter=sum(map(operator.eq, words, words[1:])) / len(words),
                unfinished=float(not words[-1].endswith(_SENTENCE_ENDS)),
                duplicate=float(line in seen),
                notice=float(
                    len(words) <= _NOTICE_WORDS
                    and bool(_LEGAL_NOTICE.search(line.lower()))
                ),
            )
            seen.add(line)
    return metrics


def _bin_features(lines: list) -> np.ndarray:
    """Return the bin index for each metric of each line."""
    features, offset = [], 0
    for bins, values in zip(
        _FEATURE_BINS, np.reshape(lines, (-1, len(_FEATURE_BINS))).T, strict=True
    ):
        features.append(offset + np.searchsorted(list(bins), values, side="right") - 1)
        offset += len(bins)
    return np.array(features)


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return REPEAT_WINDOW + int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum())


def _compute_text_stats(data: bytes) -> dict:
    words = data.split()
    num_repeated = _count_repeated_words(words)
    return {
        "n_words": len(words),
        "word_chars": len(b"".join(words).decode()),
        "n_symbols": len(data) - len(data.translate(None, SYMBOLS)),
        "n_repeat_words": num_repeated,
        "base_failed": len(words) < MIN_WORDS
        or 100 * num_repeated > MAX_REPEAT_PERCENT * len(words),
    }


def _assess_texts(
    model: crf.Weights, min_content: float, texts: list[str]
) -> list[dict]:
    encoded = [text.encode() for text in texts]
    doc_metrics = [_compute_line_metrics(data) for data in encoded]
    scores = crf.node_scores(
        model, _bin_features([v for lines in doc_metrics for v in lines.values()])
    )
    lengths = np.array([len(lines) for lines in doc_metrics if lines], int)
    labels = iter(crf.viterbi(scores, model.pair[0], lengths).tolist())
    assessments = [_compute_text_stats(data) for data in encoded]
    for assessment, lines in zip(assessments, doc_metrics, strict=True):
        boilerplate_lines = [
            line_no for line_no in lines if next(labels) == BOILERPLATE
        ]
        content_words = assessment["n_words"] - sum(
            lines[line_no].words for line_no in boilerplate_lines
        )
        content_share = content_words / max(assessment["n_words"], 1)
        assessment.update(
            n_dup_lines=int(sum(line.duplicate for line in lines.values())),
            boilerplate_lines=boilerplate_lines,
            content_share=content_share,
            kept=not assessment["base_failed"] and content_share >= min_content,
        )
    return assessments


def initial_line_model() -> crf.Weights:
    """Return the hand-tuned weights used to initialise training."""
    log_odds = np.array(
        [value for bins in _FEATURE_BINS for value in bins.values()], float
    )
    return crf.Weights(
        np.stack([-log_odds / 2, log_odds / 2]), np.array([[[0.5, -0.5], [-0.5, 0.5]]])
    )


def train_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 2000,
    max_lines: int = 30_000,
) -> crf.Weights:
    """Fit the line model on document-level ``labels``: ``doc_id`` and ``quality`` (0 or 1).

    All lines of a low-quality document count as boilerplate, as do the notices and duplicate lines
    of a high-quality one. Training chains span documents, so the model sees label transitions.
    Training samples at most ``max_documents`` and ``max_lines``. Labels with nulls are ignored, and
    conflicting labels resolve to the lower quality. With no labels, the initial model is returned.
    """
    doc_labels = labels.select("doc_id", "quality").dropna().groupBy("doc_id")
    doc_labels = sample_by_hash(
        doc_labels.agg(F.min("quality").alias("quality")), max_documents, "doc_id"
    )
    metrics_udf = scalar_text_udf(
        lambda text: list(_compute_line_metrics(text.encode()).values()),
        "array<array<double>>",
    )
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(doc_labels), "doc_id")
        .withColumn("draw", F.xxhash64("doc_id", "text"))
        .select("draw", "quality", F.posexplode(metrics_udf("text")))
        .orderBy("draw", "pos")
        .limit(max_lines)
        .select("quality", "col")
        .collect()
    )
    lines = [_LineMetrics(*values) for _, values in sample]
    targets = [
        BOILERPLATE if row.quality == 0 or line.duplicate or line.notice else CONTENT
        for row, line in zip(sample, lines, strict=True)
    ]
    successors = np.flatnonzero(np.arange(len(lines)) % _TRAINING_CHAIN_LENGTH)
    chains = crf.Graph(_bin_features(lines), [(successors - 1, successors)])
    return crf.fit(
        initial_line_model(), chains, np.array(targets, int), sweeps=6, penalty=5.0
    )


def _assessment_column(model: crf.Weights, min_content: float) -> Column:
    return batched_text_udf(
        partial(_assess_texts, model, min_content), _ASSESSMENT_SCHEMA
    )("text")


def assess_quality(
    docs: DataFrame, model: crf.Weights, min_content: float = 0.5
) -> DataFrame:
    """Add the text statistics, ``base_failed``, the line labels and the ``kept`` flag.

    A text fails the rules if it has fewer than 20 words, or over 30% of them are in repeated
    8-grams. ``boilerplate_lines`` are zero-based, and ``content_share`` is the fraction of words in
    the other lines. A document is kept if it passes the rules and ``content_share >= min_content``.

    Each text is assessed whole and independently, so null ids and duplicate rows have no effect.
    Null and blank texts have all-zero counts and fail. Empty input returns an empty DataFrame.
    """
    return expand_struct(docs, _assessment_column(model, min_content))


def drop_low_quality(
    docs: DataFrame, model: crf.Weights, min_content: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`assess_quality` flags as ``kept``, unchanged."""
    return docs.filter(_assessment_column(model, min_content)["kept"])
