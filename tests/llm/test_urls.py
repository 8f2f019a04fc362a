"""Test URL rules against a reference matcher and the language models on held-out URLs."""

import math
import re
from collections import Counter, defaultdict
from random import Random

import pytest

from dockclock.llm.jobs import URL_RULES, url_verdicts
from dockclock.llm.urls import (
    UrlRule,
    apply_rules,
    classify_urls,
    score_urls,
    train_url_model,
)
from tests.llm import samples
from tests.llm.samples import collect_sorted_by_id, corpus, records
from tests.support import require_sample_folder


def pages(spark, urls: list, **columns):
    return corpus(spark, urls, **columns).withColumnRenamed("text", "url")


def assert_url_rules_match_reference(rows: list[dict], urls: list) -> None:
    for row, url in zip(rows, urls, strict=True):
        host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
        host, slash, path = host_and_path.partition("/")
        host, path = host.encode().lower().decode(), slash + path
        matching_rules = {
            rule.host + rule.path: rule.verdict
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        }
        longest_match = max(matching_rules, key=len, default=None)
        assert (row["host"], row["path"], row["rule"]) == (host, path, longest_match)
        assert row["verdict"] == matching_rules.get(longest_match, row["verdict"])


def generate_labelled_urls(spark, seeds: range):
    """Generate synthetic URLs, rejecting about 90% of those with a spam word and 10% of the rest."""
    hosts = ("library.example", "casino-win.example")
    urls = [f"https://{hosts[n % 2]}/{samples.words(n, 1)[0]}/{n}" for n in seeds]
    rejected = [Random(seed).random() < (0.1, 0.9)[seed % 2] for seed in seeds]
    return pages(spark, urls, rejected=rejected)


class ReferenceWittenBellModel:
    """Recursive generalised Witten-Bell smoothing. "^" and "$" mark the start and end of a URL."""

    def __init__(self, urls: list[str], order: int, smoothing: float):
        self.order = order
        self.smoothing = smoothing
        self.after = defaultdict(Counter)
        for url in urls:
            for context, character in self.steps(url):
                for start in range(len(context) + 1):
                    self.after[context[start:]][character] += 1

    def steps(self, url: str | None) -> list[tuple[str, str]]:
        text = f"^{(url or '').lower()}$"
        return [
            (text[max(i - self.order, 0) : i], text[i]) for i in range(1, len(text))
        ]

    def probability(self, context: str, character: str) -> float:
        backoff_prob = self.probability(context[1:], character) if context else 1 / 256
        if not (counts := self.after[context]):
            return backoff_prob
        escape_count = self.smoothing * len(counts)
        return (counts[character] + escape_count * backoff_prob) / (
            counts.total() + escape_count
        )

    def per_character(self, url: str | None) -> float:
        ngrams = self.steps(url)
        return sum(math.log(self.probability(*ngram)) for ngram in ngrams) / len(ngrams)


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(
        generate_labelled_urls(spark, range(3000)), broadcast_grams=400
    )


def test_rules_match_reference_on_edge_case_urls(spark):
    urls = [
        *(
            "http://A.Example.NET/en/1",
            "http://example.net/EN/",
            "http://badexample.net/en/",
        ),
        *(
            "http://a.net",
            "http://a.net?x=/",
            "http://a.net:80/",
            "http://planet/",
            "x://net/",
        ),
        *(
            "http://É.org/fr/#a?b",
            "a.org/fr/?to=http://example.com/de/\nx",
            "a.net/",
            "",
            None,
        ),
    ]
    assert_url_rules_match_reference(
        collect_sorted_by_id(apply_rules(pages(spark, urls), URL_RULES)), urls
    )


def test_first_rule_takes_precedence_on_equal_length(spark):
    rules = [UrlRule("allow", "a.org", "/"), UrlRule("block", "org", "/x/")]
    assert (
        apply_rules(pages(spark, ["http://a.org/x/"]), rules).first().verdict == "allow"
    )


@pytest.mark.parametrize("context", ["", "a", "ab", "zz", "za"])
def test_probabilities_sum_to_one(context):
    reference = ReferenceWittenBellModel(["abracadabra"], order=2, smoothing=2.5)
    assert sum(
        reference.probability(context, chr(code)) for code in range(256)
    ) == pytest.approx(1)


def test_scores_match_reference_regardless_of_broadcast_limit(spark):
    labelled_df = generate_labelled_urls(spark, range(200))
    train_rows = records(labelled_df.filter("pmod(xxhash64(url), 5) != 0"))
    accepted_lm, rejected_lm = (
        ReferenceWittenBellModel(
            [row["url"] for row in train_rows if row["rejected"] == label], 3, 2.5
        )
        for label in (False, True)
    )
    urls = [
        row["url"] for row in records(generate_labelled_urls(spark, range(150, 250)))
    ]
    urls += [None, "", "HTTP://É.example/😀", "1" * 50, *[urls[0]] * 1200]
    expected = [
        rejected_lm.per_character(url) - accepted_lm.per_character(url) for url in urls
    ]
    scores = []
    for limit in (0, 300, 10**6):
        url_model = train_url_model(
            labelled_df, order=3, smoothing=2.5, broadcast_grams=limit
        )
        assert len(url_model.frequent) <= limit and (url_model.rare is None) == (
            limit == 10**6
        )
        scores.append(
            [
                row["url_score"]
                for row in collect_sorted_by_id(
                    score_urls(pages(spark, urls), url_model)
                )
            ]
        )
    assert scores[0] == scores[1] == scores[2] == pytest.approx(expected, abs=1e-5)


def test_held_out_urls_get_calibrated_probabilities(spark, model):
    rows = collect_sorted_by_id(
        classify_urls(generate_labelled_urls(spark, range(5000, 5400)), [], model)
    )
    for host_rows, verdict, rate in (
        (rows[::2], "allow", 0.1),
        (rows[1::2], "block", 0.9),
    ):
        assert sum(row["verdict"] == verdict for row in host_rows) >= 0.97 * len(
            host_rows
        )
        mean_probability = sum(row["block_probability"] for row in host_rows) / len(
            host_rows
        )
        assert mean_probability == pytest.approx(rate, abs=0.05)


def test_handles_edge_case_rows(spark):
    docs = samples.create_edge_case_corpus(
        spark, "host", "verdict", "rule", "url_score"
    )
    docs = docs.selectExpr("*", "text AS url", "doc_id > 4 AS rejected")
    classified_df = classify_urls(
        docs, URL_RULES, train_url_model(docs, broadcast_grams=2000)
    )
    results = samples.collect_edge_case_results(classified_df)
    assert_url_rules_match_reference(
        list(results.values()), [text for _, text in results]
    )
    assert all(row["verdict"] in ("allow", "block") for row in results.values())
    assert results[1, None]["block_probability"] == results[2, ""]["block_probability"]


def test_handles_empty_input(spark, model):
    untrained_model = train_url_model(
        pages(spark, []).selectExpr("url", "true AS rejected")
    )
    row = classify_urls(
        pages(spark, ["http://a.example/"]), URL_RULES, untrained_model
    ).first()
    assert (row.verdict, row.block_probability) == ("allow", 0.5)
    assert collect_sorted_by_id(classify_urls(pages(spark, []), URL_RULES, model)) == []


def test_report_matches_reference_on_sample_data(spark):
    rows = collect_sorted_by_id(
        url_verdicts(spark, require_sample_folder("sf0.01")), "page_id"
    )
    assert_url_rules_match_reference(
        rows, [row["url"] for row in samples.load_sample_table("pages")]
    )
    assert {row["verdict"] for row in rows if row["rule"] is None} == {"allow", "block"}
