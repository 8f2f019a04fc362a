"""PII detection with regexes, plus a skip-chain CRF (Sutton and McCallum, 2004) for what they miss.

Regexes detect e-mail addresses, IP addresses, card numbers and phone numbers. The CRF detects the
entity types in its training data, such as names. Besides adjacent tokens it links distant mentions
of the same token, so that "Dr Okafor" in the first line also tags a bare "OKAFOR" pages later.
These skip edges create cycles, so inference uses loopy belief propagation over the whole document.
Every token gets a label, regardless of its case, script or frequency.
"""

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dockclock.llm import crf
from dockclock.llm.frames import sample_by_hash
from dockclock.llm.texts import batched_text_udf

Span = tuple[str, int, int]

REGEX_PII_KINDS = ("email", "ip", "card", "phone")
SPANS_TYPE = "array<struct<kind: string, start: int, end: int, learned: boolean>>"

# The first two also consume a prefix that fails to match in full, which keeps the scan linear.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9][0-9]*+((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_TOKEN = re.compile(r"\w+(?:-\w+)*|\S|\n")
# Token shapes as RE2 patterns; the first match wins. Shapes after the first seven are "plain":
# lowercase words, caseless scripts and punctuation. Their features and edges have separate weights,
# because plain tokens are so frequent that they would otherwise dominate training.
_SHAPE_PATTERNS = (
    r"^\p{Lu}$",
    r"^\d{1,5}$",
    r"^\d{13,}$",
    r"^[\d-]*\d$",
    r"\d",
    r"^\p{Lu}[^\p{Ll}]*$",
    r"^\p{Lu}",
    r"^\p{L}",
    r"^[.!?\n]?$",
    r"",
)
_FIRST_PLAIN_SHAPE = 7
_CONTEXT_OFFSETS = (-3, -2, -1, 0, 1, 2)
_PADDING = [""] * 3
_MAX_BP_ITERATIONS = 8
# Prior weight towards label 0 for the last feature (more than two tokens into a repetition run).
# Without it, the tokens of a long run would reinforce each other into a false positive.
_REPETITION_PRIOR = 6.0


class PiiTagger(NamedTuple):
    """A fitted CRF tagger. Label 0 is non-PII, and label ``i`` is ``kinds[i - 1]``."""

    kinds: list[str]
    vocabulary: list[str]
    weights: crf.Weights


def _extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_valid_card_number(digits: list[int]) -> bool:
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 16 <= len(digits) <= 19 and (sum(digits[::-2]) + doubled_sum) % 10 == 0


def _is_octet(part: str) -> bool:
    significant_digits = part.lstrip("0")
    return len(significant_digits) <= 3 and int(significant_digits or 0) <= 255


def find_regex_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each PII kind that pass its validation."""
    if "@" in text:
        yield from (
            ("email", *match.span()) for match in _EMAIL.finditer(text) if match[1]
        )
    if not any(digit in text for digit in "0123456789"):
        return
    for match in _IP.finditer(text):
        if match[1] and all(map(_is_octet, match[0].split("."))):
            yield "ip", *match.span()
    yield from (
        ("card", *m.span())
        for m in _CARD.finditer(text)
        if _is_valid_card_number(_extract_digits(m))
    )
    yield from (
        ("phone", *m.span())
        for m in _PHONE.finditer(text)
        if 8 <= len(_extract_digits(m)) <= 15
    )


def _build_skip_edges(mention_ids: np.ndarray) -> crf.Edges:
    """Link each node to the previous and the first node with the same mention id.

    This keeps all mentions within two hops of each other without creating an edge for every pair.
    """
    order = np.argsort(mention_ids, kind="stable")
    positions = np.arange(len(order))
    group_start = np.maximum.accumulate(
        np.where(np.diff(mention_ids[order], prepend=-1), positions, 0)
    )
    after_first = positions[positions > group_start]
    after_second = positions[positions > group_start + 1]
    return (
        order[np.append(after_first - 1, group_start[after_second])],
        order[np.append(after_first, after_second)],
    )


def _find_repetition_starts(token_ids: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Map each node to the start of its repetition run ("No No", "No, No"), or else to itself."""
    lag = np.select(
        [token_ids[nodes - step] == token_ids[nodes] for step in (1, 2)], (1, 2)
    )
    run_starts = np.arange(len(nodes)) - lag
    while (run_starts != run_starts[run_starts]).any():
        run_starts = run_starts[run_starts]
    return run_starts


def _build_mention_edges(
    mention_ids: np.ndarray, is_plain: np.ndarray, is_rare: np.ndarray
) -> np.ndarray:
    """Return skip edge endpoints, linking a word's plain and non-plain mentions separately.

    An extra edge joins the two groups for rare words only, since a common word like "will" is no
    evidence about "Dr Will".
    """
    group_ids = 2 * mention_ids + is_plain
    _, first_nodes = np.unique(group_ids, return_index=True)
    first_nodes = first_nodes[is_rare[first_nodes]]
    return np.hstack(
        [
            _build_skip_edges(group_ids),
            first_nodes.take(_build_skip_edges(mention_ids[first_nodes])),
        ]
    )


def _group_by_plain_endpoints(
    is_plain: np.ndarray, *edge_sets: np.ndarray
) -> list[crf.Edges]:
    """Split each edge set by its number of plain endpoints, ordered by that number (0, 1, 2)."""
    with_counts = [(edges, is_plain[edges].sum(axis=0)) for edges in edge_sets]
    return [
        tuple(edges.compress(count == n, axis=1))
        for n in range(3)
        for edges, count in with_counts
    ]


def _build_graph(
    texts: list[str], vocabulary: list[str]
) -> tuple[crf.Graph, np.ndarray, np.ndarray, np.ndarray]:
    """Return a graph with one node per token, plus each node's text index, token index and run start."""
    tokenised = [_PADDING + _TOKEN.findall(text) for text in texts]
    text_starts = np.cumsum([0, *map(len, tokenised)])
    tokens = pa.array(
        list(chain(*tokenised, _PADDING)), pa.string()
    ).dictionary_encode()
    token_ids = tokens.indices.to_numpy()
    unique_tokens = tokens.dictionary
    lowercased = pc.utf8_lower(unique_tokens)
    shapes = np.argmax(
        [pc.match_substring_regex(unique_tokens, s) for s in _SHAPE_PATTERNS], axis=0
    )[token_ids]
    vocab_ids = pc.index_in(lowercased, pa.array(vocabulary, pa.string())).fill_null(
        len(vocabulary)
    )
    word_ids = vocab_ids.to_numpy()[token_ids]

    # Token id 0 is the padding, because it is encoded first.
    nodes = np.flatnonzero(token_ids)
    is_plain = shapes[nodes] >= _FIRST_PLAIN_SHAPE
    is_rare = word_ids[nodes] == len(vocabulary)
    run_starts = _find_repetition_starts(token_ids, nodes)
    shape_trigrams = [shapes[nodes + step] for step in (-1, 0, 1)]
    templates = [np.ravel_multi_index(shape_trigrams, [len(_SHAPE_PATTERNS)] * 3)]
    templates += [
        values[nodes + step]
        for values in (shapes, word_ids)
        for step in _CONTEXT_OFFSETS
    ]
    templates.append(nodes - nodes[run_starts] > 2)
    features = (
        2 * (np.array(templates) + _template_offsets(vocabulary)[:-1, None]) + is_plain
    )

    text_indices = np.searchsorted(text_starts, nodes, side="right") - 1
    adjacent = np.flatnonzero(np.diff(nodes) == 1)
    normalised_ids = (
        pc.replace_substring(lowercased, "-", "").dictionary_encode().indices.to_numpy()
    )
    mention_ids = text_indices * len(normalised_ids) + normalised_ids[token_ids[nodes]]
    # Only a run's first node gets skip edges, so repeats cannot outweigh a cue. The rest inherit its label.
    run_heads = np.flatnonzero(nodes == nodes[run_starts])
    skip_edges = run_heads[
        _build_mention_edges(
            mention_ids[run_heads], is_plain[run_heads], is_rare[run_heads]
        )
    ]
    edges = _group_by_plain_endpoints(
        is_plain, np.stack([adjacent, adjacent + 1]), skip_edges
    )
    token_indices = nodes - text_starts[text_indices] - len(_PADDING)
    return crf.Graph(features, edges), text_indices, token_indices, run_starts


def _template_offsets(vocabulary: list[str]) -> np.ndarray:
    sizes = [
        size
        for size in (len(_SHAPE_PATTERNS), len(vocabulary) + 1)
        for _ in _CONTEXT_OFFSETS
    ]
    return np.cumsum([0, len(_SHAPE_PATTERNS) ** 3, *sizes, 2])


def _token_spans(text: str) -> list[tuple[int, int]]:
    return [token.span() for token in _TOKEN.finditer(text)]


def train_tagger(
    examples: DataFrame,
    max_examples: int = 1500,
    max_chars: int = 2000,
    min_texts: int = 4,
) -> PiiTagger:
    """Fit the CRF on examples with a ``text`` and its ``spans`` of (kind, start, end).

    Training samples at most ``max_examples`` texts of up to ``max_chars`` characters; split longer
    ones into passages first. A word enters the vocabulary if at least ``min_texts`` examples contain
    it. Rows with nulls are ignored, and a tagger trained on no examples detects nothing.
    """
    valid_examples = (
        examples.select("text", "spans")
        .dropna()
        .filter(f"length(text) <= {max_chars:d}")
    )
    rows = sample_by_hash(valid_examples, max_examples, "text", "spans").collect()
    texts = [row.text for row in rows]
    spans = [[span for span in row.spans if span and None not in span] for row in rows]
    kinds = sorted({span.kind for span in chain(*spans)})
    doc_freqs = Counter(
        chain(*({token.lower() for token in _TOKEN.findall(t)} for t in texts))
    )
    vocabulary = sorted(word for word, count in doc_freqs.items() if count >= min_texts)
    graph, text_indices, token_indices, _ = _build_graph(texts, vocabulary)
    offsets = list(map(_token_spans, texts))

    def get_label(text_idx: int, token_idx: int) -> int:
        start, _ = offsets[text_idx][token_idx]
        return next(
            (
                kinds.index(s.kind) + 1
                for s in spans[text_idx]
                if s.start <= start < s.end
            ),
            0,
        )

    num_labels = len(kinds) + 1
    # Single precision is sufficient here and speeds up message passing.
    prior = crf.Weights(
        np.zeros((num_labels, 2 * _template_offsets(vocabulary)[-1]), np.float32),
        np.zeros((3, 2, num_labels, num_labels), np.float32),
    )
    prior.unary[0, -2:] = _REPETITION_PRIOR
    targets = np.fromiter(map(get_label, text_indices, token_indices), int)
    return PiiTagger(
        kinds,
        vocabulary,
        crf.fit(prior, graph, targets, sweeps=_MAX_BP_ITERATIONS // 2, penalty=0.3),
    )


def _predict_spans(
    tagger: PiiTagger, confidence: float, texts: list[str]
) -> list[list[Span]]:
    """Return, for each text, the spans of consecutive tokens that share a non-zero label."""
    graph, text_indices, token_indices, run_starts = _build_graph(
        texts, tagger.vocabulary
    )
    beliefs, _ = crf.run_belief_propagation(tagger.weights, graph, _MAX_BP_ITERATIONS)
    labels = np.where(beliefs[0] < 1 - confidence, beliefs.argmax(axis=0), 0)
    labels = np.where(labels, labels, labels[run_starts])
    pii_nodes = np.flatnonzero(labels)
    offsets = {
        text_idx: _token_spans(texts[text_idx])
        for text_idx in set(text_indices[pii_nodes].tolist())
    }
    spans: list[list[Span]] = [[] for _ in texts]
    previous = None
    for text_idx, token_idx, label in (
        np.stack([text_indices, token_indices, labels]).T[pii_nodes].tolist()
    ):
        start, end = offsets[text_idx][token_idx]
        if previous == (text_idx, token_idx - 1, label):
            _, start, _ = spans[text_idx].pop()
        spans[text_idx].append((tagger.kinds[label - 1], start, end))
        previous = (text_idx, token_idx, label)
    return spans


def _find_all_spans(
    tagger: PiiTagger, confidence: float, texts: list[str]
) -> list[list[tuple]]:
    results = []
    for text, predicted_spans in zip(
        texts, _predict_spans(tagger, confidence, texts), strict=True
    ):
        regex_spans = list(find_regex_spans(text))
        covered = {
            offset for _, start, end in regex_spans for offset in range(start, end)
        }
        extra_spans = sorted(
            span for span in predicted_spans if not covered.issuperset(range(*span[1:]))
        )
        results.append(
            [(*span, False) for span in regex_spans]
            + [(*span, True) for span in extra_spans]
        )
    return results


def find_personal_data(
    docs: DataFrame, tagger: PiiTagger, confidence: float = 0.7
) -> DataFrame:
    """Add ``personal_spans``: (kind, start, end, learned) in code points, end exclusive.

    Regex spans come first, ordered by kind as in ``REGEX_PII_KINDS`` and then by start. Tagger spans
    follow, ordered by kind name and start, unless regex spans already cover them. A token is tagged
    if its PII probability exceeds ``confidence``. Pass the spans to ``texts.mask_spans`` to redact.

    Each text is tagged whole and independently, so null ids and duplicate rows have no effect. Null
    and empty texts have no spans. Empty input returns an empty DataFrame.
    """
    find_spans_udf = batched_text_udf(
        partial(_find_all_spans, tagger, confidence), SPANS_TYPE
    )
    return docs.withColumn("personal_spans", find_spans_udf("text"))
