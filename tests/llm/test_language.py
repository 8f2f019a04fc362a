"""Tests for compression-based language identification of unseen and ambiguous texts."""

import pytest

from dockclock.llm.jobs import document_languages
from dockclock.llm.language import identify_languages, train_dictionaries
from tests.llm import samples
from tests.llm.samples import collect_sorted_by_id, corpus, generate_text
from tests.support import require_sample_folder

# Two synthetic languages.
LETTERS_BY_LANGUAGE = {"hard": "kptx", "soft": "lmnw"}


def generate_text_in_language(lang: str, seed: object, count: int) -> str:
    return generate_text(seed, count, letters=LETTERS_BY_LANGUAGE[lang])


@pytest.fixture(scope="module")
def training(spark):
    langs = list(LETTERS_BY_LANGUAGE) * 20
    return corpus(
        spark,
        [generate_text_in_language(lang, n, 200) for n, lang in enumerate(langs)],
        lang=langs,
    )


def detect_languages(spark, texts: list, dictionaries: dict, **settings) -> list[tuple]:
    rows = collect_sorted_by_id(
        identify_languages(corpus(spark, texts), dictionaries, **settings)
    )
    return [(row["nearest_language"], row["language"]) for row in rows]


def test_scores_full_text_and_rejects_low_margin_predictions(spark, training):
    dictionaries = train_dictionaries(training, documents_per_language=15)
    assert dictionaries == train_dictionaries(
        training.repartition(5), documents_per_language=15
    )
    mixed_text = generate_text_in_language(
        "hard", "start", 30
    ) + generate_text_in_language("soft", "rest", 300)
    actual = detect_languages(
        spark,
        [generate_text_in_language("hard", "new", 40), mixed_text, "言語", "12 + ²"],
        dictionaries,
    )
    assert actual == [
        ("hard", "hard"),
        ("soft", "soft"),
        ("hard", "und"),
        ("und", "und"),
    ]


def test_raises_when_max_languages_is_exceeded(training):
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_dictionaries(training, documents_per_language=3, max_languages=1)


def test_handles_edge_case_rows(spark):
    docs = samples.create_edge_case_corpus(spark, "language", "margin")
    dictionaries = train_dictionaries(docs)
    assert list(dictionaries) == ["xx", "yy"]
    for (_, text), row in samples.collect_edge_case_results(
        identify_languages(docs, dictionaries)
    ).items():
        assert (row["nearest_language"] == "und") == (not text or text.isspace())
        assert 0 <= row["margin"] <= 1


def test_handles_empty_tables(spark):
    assert train_dictionaries(corpus(spark, [])) == {}
    assert detect_languages(spark, ["words"], {}) == [("und", "und")]
    assert detect_languages(spark, [], {"xx": b"a"}) == []
    assert detect_languages(spark, ["a"], {"xx": b"a"}) == [("xx", "und")]


def test_held_out_accuracy_on_sample_tables(spark):
    rows = collect_sorted_by_id(
        document_languages(spark, require_sample_folder("sf0.01"))
    )
    pairs = zip(rows, samples.load_sample_table("documents"), strict=True)
    is_correct = [
        row["lang_pred"] == doc["lang"] for row, doc in pairs if row["held_out"]
    ]
    assert len(is_correct) > 150 and sum(is_correct) / len(is_correct) > 0.97
