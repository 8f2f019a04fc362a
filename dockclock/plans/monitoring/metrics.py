"""Per-minute rollups of metric messages."""

from pyspark.sql import DataFrame, SparkSession

from dockclock.operators import metrics
from dockclock.sources.partitions import by_day
from dockclock.sources.store import Table
from dockclock.sources.tables import Dirs, Tables

METRICS = Table("metrics", metrics.SAMPLE_COLUMNS, by_day("metric_ts"))


def _load_samples(spark: SparkSession, data_dir: Dirs) -> DataFrame:
    """Load all metric samples. Duplicates and null values do not affect either rollup."""
    tables = Tables(spark, data_dir)

    def decode_messages() -> DataFrame:
        decoded = metrics.decode_samples(tables.messages("metrics"))
        # The generator blocks predicate pushdown, which would duplicate the decoding expressions.
        return decoded.selectExpr(f"inline(array(struct({', '.join(METRICS.keys)})))")

    return tables.written_or(METRICS, decode_messages)


def counter_rate(spark: SparkSession, data_dir: Dirs) -> DataFrame:
    """Compute each counter's rate per region and minute, accounting for counter resets."""
    return metrics.compute_counter_rates(_load_samples(spark, data_dir))


def gauge_average(spark: SparkSession, data_dir: Dirs) -> DataFrame:
    """Compute each gauge's per-minute average, weighting all reporting regions equally."""
    return metrics.compute_gauge_averages(_load_samples(spark, data_dir))
