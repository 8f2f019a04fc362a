"""End-to-end tests that the output shards reflect every stage of the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from dockclock.llm.simhash import fingerprint
from tests.llm import samples
from tests.llm.test_decontamination import find_overlaps_brute_force
from tests.llm.test_quality import plain_counts
from tests.llm.test_simhash import find_near_duplicate_pairs
from tests.support import require_sample_folder


def test_shards_are_filtered_deduplicated_decontaminated_and_mixed(spark):
    rows = samples.records(corpus_pipeline.run(spark, require_sample_folder("sf0.01")))
    documents = {row["doc_id"]: row for row in samples.load_sample_table("documents")}
    assert all(documents[row["doc_id"]].items() <= row.items() for row in rows)
    texts = {row["doc_id"]: row["text"] for row in rows}
    assert len(texts) > len(documents) / 2

    low_quality_ids = {
        row["doc_id"]
        for row in samples.load_sample_table("labels")
        if not row["quality"]
    }
    assert not low_quality_ids & set(texts)
    assert not any(plain_counts(text)[-1] for text in texts.values())
    assert not find_near_duplicate_pairs(
        {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    )
    items = [tuple(row.values()) for row in samples.load_sample_table("benchmark")]
    assert not any(
        hits for _, hits, _ in find_overlaps_brute_force(list(texts.values()), items)
    )

    sources = sorted({row["source"] for row in rows})
    words_by_weight = Counter()
    for row in rows:
        words_by_weight[sources.index(row["source"]) % 3 + 1] += len(
            row["text"].split()
        )
    source_counts = Counter(rank % 3 + 1 for rank in range(len(sources)))
    normalized_counts = [
        words_by_weight[weight] / (weight * count)
        for weight, count in source_counts.items()
    ]
    assert max(normalized_counts) < 1.1 * min(normalized_counts)
    assert len({(row["shard"], row["slot"]) for row in rows}) == len(rows)


def test_every_stage_handles_edge_case_rows_and_empty_input(spark):
    docs = samples.create_edge_case_corpus(spark)
    folder = require_sample_folder("sf0.001")
    counts = []
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        assert result.columns[: len(docs.columns)] == docs.columns
        counts.append(
            samples.count_id_text_pairs(samples.records(result))[
                5, samples.DUPLICATE_TEXT
            ]
        )
        assert samples.records(stage(spark, docs.limit(0), folder)) == []
    assert counts == [2, 1, 2, 6, 2]
