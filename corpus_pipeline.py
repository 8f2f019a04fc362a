"""Pipeline from raw documents to training shards: filter, deduplicate, decontaminate, mix, shard.

Each stage takes the Spark session, the previous stage's output and the data directory, from which
it reads any additional inputs. Run it with ``spark-submit corpus_pipeline.py DATA OUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from dockclock.llm.decontamination import drop_contaminated
from dockclock.llm.jobs import NUM_SHARDS, fit_line_model, read_table, source_weights
from dockclock.llm.mixing import plan_mix
from dockclock.llm.quality import drop_low_quality
from dockclock.llm.sharding import assign_shards, write_shards
from dockclock.llm.simhash import drop_near_duplicates
from dockclock.session import build_session, new_work_dir, materialize_to_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the heuristic quality rules or are mostly boilerplate."""
    return drop_low_quality(docs, fit_line_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source has its target share of the word count."""
    return plan_mix(docs, source_weights).documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and a position within that shard."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing intermediate results to shared Parquet storage."""
    work_dir = new_work_dir(spark)
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    for name, stage in intermediate_stages:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("out", help="a new folder for the shards")
    arguments = parser.parse_args()
    write_shards(run(build_session("corpus pipeline"), arguments.data), arguments.out)
