"""The corpus operators with their production settings, as reports on a data folder."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockclock.llm import crf
from dockclock.llm.decontamination import find_contamination
from dockclock.llm.language import identify_languages, train_dictionaries
from dockclock.llm.mixing import Source, Weights, plan_mix
from dockclock.llm.personal_data import (
    REGEX_PII_KINDS,
    find_personal_data,
    train_tagger,
)
from dockclock.llm.quality import assess_quality, train_line_model
from dockclock.llm.secret_scan import scan_secrets, train_secret_model
from dockclock.llm.sharding import assign_shards
from dockclock.llm.simhash import find_near_duplicate_groups
from dockclock.llm.suffixes import remove_repeated_passages
from dockclock.llm.texts import text_or_empty
from dockclock.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    classify_urls,
    train_url_model,
)
from dockclock.session import apply_defaults

NUM_SHARDS = 40

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table: ``documents``, ``benchmark``, ``labels`` or ``pages``."""
    apply_defaults(spark)
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def source_weights(sources: list[Source]) -> Weights:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def fit_line_model(spark: SparkSession, data_dir: str) -> crf.Weights:
    """Train the line model on the labelled documents in ``data_dir``."""
    return train_line_model(
        *(read_table(spark, data_dir, t) for t in ("documents", "labels"))
    )


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark items, based on ten-word matches."""
    docs, benchmark = (
        read_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "hit_spans",
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Build a manifest of byte-balanced shards with each document's position, size and checksum."""
    return assign_shards(read_table(spark, data_dir, "documents"), shards).select(
        "doc_id",
        "size",
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repeated passages of 50 words or more, and its deduplicated text."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_repeated_words",
        "n_removed_words",
        "n_repeated_words > 0 AS has_repeat",
        "repeated_spans",
        "removed_spans",
        "deduplicated_text",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def secret_report(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Report each document's secrets, filtered by a classifier trained on labelled ``findings``."""
    return scan_secrets(docs, train_secret_model(findings)).select(
        "doc_id",
        "n_candidates",
        F.size("secret_spans").cast("bigint").alias("n_secrets"),
        (F.size("secret_spans") > 0).alias("has_secret"),
        "secret_spans",
    )


def personal_data_report(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """Report each document's PII, detected by regexes and by a tagger trained on ``examples``."""
    regex_spans = F.filter("personal_spans", lambda span: ~span.learned)

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(regex_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    return find_personal_data(docs, train_tagger(examples)).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in REGEX_PII_KINDS),
        F.sha2(_format_spans(regex_spans), 256).alias("base_sha256"),
        _format_spans(F.col("personal_spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.expr("crc32(binary(string(doc_id))) % 5 = 0")
    return identify_languages(docs, train_dictionaries(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("nearest_language").alias("lang_pred"),
        F.col("margin").alias("score"),
        F.col("language").alias("lang_accepted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words are sampled from each document for a mix the size of the corpus."""
    mix = plan_mix(read_table(spark, data_dir, "documents"), source_weights)
    return mix.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, boilerplate lines and filter decision."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return assess_quality(docs, fit_line_model(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "content_share", "boilerplate_lines"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. A model trained on the rule-matched URLs classifies the rest."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labelled = apply_rules(pages, URL_RULES).withColumn(
        "rejected", F.col("verdict") == BLOCK
    )
    return classify_urls(pages, URL_RULES, train_url_model(labelled)).drop("url")
