"""Schemas and batch and streaming readers for the input tables."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dockclock.functions.filters import ALL_TIME, TimeRange
from dockclock.functions.text import sql_in_list
from dockclock.operators.keyed import broadcast_if_small
from dockclock.session import apply_defaults
from dockclock.sources.folders import Folder
from dockclock.sources.store import Snapshot, Store, Table

# A data directory, or a list of the data directory followed by other jobs' output directories.
Dirs = str | Sequence[str]

SMALL_TABLE_BYTES = 2**20

# Kafka position and ingestion time of a row. These are the last columns of every raw ERP table.
KAFKA_METADATA_COLUMNS = (
    "kafka_topic",
    "kafka_partition",
    "kafka_offset",
    "received_at",
)
_KAFKA_METADATA_DDL = "kafka_topic string, kafka_partition bigint, kafka_offset bigint, received_at timestamp"

SCHEMAS = {
    "raw_oeordh": f"""brnch bigint, order_no bigint, cusno bigint, otype int, rstat int, fdate int,
        dlvrcd string, torval double, dlvr1 string, {_KAFKA_METADATA_DDL}""",
    "raw_oeordl": f"""lbrnch bigint, lorder bigint, lline bigint, rstat int, iexch string,
        boqty int, reqty int, rpart string, {_KAFKA_METADATA_DDL}""",
    "raw_wmopckh": f"""obr bigint, ono bigint, oco bigint, owhse bigint, picker string,
        waveid bigint, parentord bigint, {_KAFKA_METADATA_DDL}""",
    "raw_otslog": f"""olbran bigint, olord bigint, olodat int, oltran string, oltdat int,
        olttim string, oluser string, {_KAFKA_METADATA_DDL}""",
    "ship_meth": "branch bigint, dlvrcd string, route_type string, route_name string",
    "sla_config": """order_type string, pick_sla_minutes int, stage_sla_minutes int,
        stage_complete_sla_minutes int, pack_sla_minutes int, ship_sla_minutes int, rules string""",
    "shop_customers": """customer_id string, name string, email string, phone string, street string,
        city string, state string, zip_code string, country string, created_at timestamp""",
    "shop_orders": """order_id string, customer_id string, total_amount decimal(10, 2),
        status string, order_date timestamp""",
    "shop_order_items": """id bigint, order_id string, product_id string, product_name string,
        price decimal(10, 2), quantity int""",
    "shop_payments": """payment_id string, order_id string, customer_id string,
        amount decimal(10, 2), payment_method string, status string, card_type string,
        last_4_digits string, transaction_date timestamp""",
    "bus_messages": f"{_KAFKA_METADATA_DDL}, msg_key string, payload string",
    "setup_files": "file_name string, line_no bigint, line_text string",
    "erp_frames": f"{_KAFKA_METADATA_DDL}, key_frame binary, value_frame binary",
    "erp_schemas": "schema_id bigint, subject string, schema_version int, schema_text string",
}
# These tables exist only at sites with binary feeds.
OPTIONAL_TABLES = ("erp_frames", "erp_schemas")


class Tables:
    """Reads input tables from a data directory with one ``NAME.parquet`` file or directory each.

    Output directories of other jobs may be listed after it. Their tables are snapshotted at
    construction and take precedence over the data directory's, so reports can reuse their results.

    ``files_per_batch`` limits the size of micro-batches; by default each reads all new files.
    """

    def __init__(
        self, spark: SparkSession, data_dir: Dirs, files_per_batch: int | None = None
    ):
        apply_defaults(spark)
        input_dir, *out_dirs = (
            data_dir if isinstance(data_dir, list | tuple) else [data_dir]
        )
        self.spark = spark
        self.folder = str(input_dir).rstrip("/")
        self.files_per_batch = files_per_batch
        self.outputs: dict[str, Snapshot] = {}
        for out_dir in out_dirs:
            snapshot = Store(spark, out_dir).snapshot()
            if not snapshot.number:
                raise FileNotFoundError(f"no job has written to {out_dir}")
            self.outputs |= dict.fromkeys(snapshot.table_names(), snapshot)

    def path(self, name: str) -> str:
        """Return the table's path in the data directory."""
        return f"{self.folder}/{name}.parquet"

    def schema(self, name: str) -> StructType:
        """Return the table's expected schema."""
        return StructType.fromDDL(SCHEMAS[name])

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.outputs:
            return self.outputs[name].read(Table(name))
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def lookup_table(self, name: str) -> DataFrame:
        """Read a table for a join, with a broadcast hint if its measured size is small enough."""
        if name in self.outputs:
            return broadcast_if_small(self[name])
        if Folder(self.spark, self.path(name)).size() > SMALL_TABLE_BYTES:
            return self[name]
        return self[name].hint("broadcast")

    def during(self, name: str, time: str, period: TimeRange) -> DataFrame:
        """Read the rows whose ``time`` column is within ``period``, with partition pruning."""
        if name in self.outputs:
            return self.outputs[name].read_period(Table(name), time, period)
        return self[name].filter(period.contains(time))

    def written_or(
        self,
        table: Table,
        compute: Callable[[], DataFrame],
        period: TimeRange = ALL_TIME,
    ) -> DataFrame:
        """Read a period of a time-partitioned table if it is materialized, or else compute it."""
        if table.name in self.outputs:
            return self.during(table.name, table.partitioning.time, period)
        return compute().filter(period.contains(table.partitioning.time))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream, oldest file first."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The file source rejects the path of a single file, but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")

    def messages(self, *topics: str) -> DataFrame:
        """Read all archived messages of the given topics."""
        return self["bus_messages"].filter(f"kafka_topic IN {sql_in_list(topics)}")

    def message_stream(self, topic: str) -> DataFrame:
        """Stream a topic's messages, starting from the earliest."""
        return self._archive.filter(f"kafka_topic = '{topic}'")

    def publish(self, topic: str, messages: DataFrame) -> None:
        """Publish ``key`` and ``value`` rows to the live message bus. A no-op for an archive."""

    @cached_property
    def _archive(self) -> DataFrame:
        """The streaming source shared by all topics, so that a query lists the files only once."""
        return self.stream("bus_messages")
