"""Small synthetic corpora and helpers for the tests."""

from collections import Counter
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import require_sample_folder

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "_key",
        "_found",
        "_record",
        "_salt",
        "_position",
        "_piece",
        "_rank",
        "_copies",
    ),
    *(
        "_marks",
        "_candidates",
        "words",
        "fingerprint",
        "start",
        "draw",
        "quality",
        "count",
        "a.b",
    ),
)

_COLUMN_TYPES = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}


def words(seed: object, count: int, letters: str = "bdfgklmnprst") -> list[str]:
    rng = Random(str(seed))
    syllables = [consonant + vowel for consonant in letters for vowel in "aeiou"]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(seed: object, count: int, **kwargs) -> str:
    return " ".join(words(seed, count, **kwargs)).capitalize() + "."


def corpus(spark: SparkSession, texts: list, **columns: list) -> DataFrame:
    """Build a documents DataFrame with IDs from 0. ``columns`` adds or overrides columns."""
    defaults = {"doc_id": range(len(texts)), "text": texts, "lang": ["xx"] * len(texts)}
    values = defaults | {"source": ["web"] * len(texts)} | columns
    arrays = {
        name: pa.array(column, _COLUMN_TYPES.get(name))
        for name, column in values.items()
    }
    return spark.createDataFrame(pa.table(arrays)).coalesce(3)


LONG_TEXT = "\n".join(generate_text(("long", line), 100) for line in range(1500))
DUPLICATE_TEXT = generate_text("twice", 60)
EDGE_CASE_ROWS = [
    (1, None, "xx", "web"),
    (2, "", None, "web"),
    (3, " \t\n", "xx", None),
    (4, LONG_TEXT, "xx", "web"),
    (5, DUPLICATE_TEXT, "xx", "books"),
    (5, DUPLICATE_TEXT, "xx", "books"),
    (5, generate_text("same id", 60), "xx", "books"),
    (None, generate_text("no id", 60), "yy", None),
    (None, DUPLICATE_TEXT, None, "web"),
    (None, None, None, None),
]


def create_edge_case_corpus(spark: SparkSession, *output_columns: str) -> DataFrame:
    """Build a corpus with nulls, empty and long texts, duplicates and conflicting column names."""
    ids, texts, langs, sources = map(list, zip(*EDGE_CASE_ROWS, strict=True))
    extra_columns = {
        name: ["mine"] * len(ids)
        for name in (*CONFLICTING_COLUMN_NAMES, *output_columns)
    }
    return corpus(spark, texts, doc_id=ids, lang=langs, source=sources, **extra_columns)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_by_id(df: DataFrame, id_column: str = "doc_id") -> list[dict]:
    return sorted(records(df), key=lambda row: row[id_column])


def count_id_text_pairs(rows: list[dict]) -> Counter:
    """Count edge-case rows by (id, text), asserting that the conflicting columns are unchanged."""
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES)
    return Counter((row["doc_id"], row["text"]) for row in rows)


def collect_edge_case_results(df: DataFrame) -> dict[tuple, dict]:
    """Assert that ``df`` holds exactly the edge-case rows, and return them keyed by (id, text)."""
    rows = records(df)
    assert len(set(df.columns)) == len(df.columns)
    assert count_id_text_pairs(rows) == Counter(row[:2] for row in EDGE_CASE_ROWS)
    return {(row["doc_id"], row["text"]): row for row in rows}


def load_sample_table(name: str, scale: str = "sf0.01") -> list[dict]:
    """Load the rows of a sample table, sorted by its first column."""
    table = pq.read_table(f"{require_sample_folder(scale)}/{name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()
