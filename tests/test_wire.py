"""Tests for decoding binary frames written by Spark's bundled Avro library, some deliberately corrupted."""

import json
import struct

import pytest

from dockclock.plans.ingest.binary_feeds import erp_binary_feed_decode
from dockclock.sources.folders import Folder
from dockclock.sources.kafka import KafkaTables
from dockclock.sources.registry import SchemaRegistry
from dockclock.sources.wire import decode_frames
from dockclock.streaming.erp.sinks import HeaderSink
from tests import builders as b
from tests.support import column, collect_sorted_rows, run_sql, require_sample_folder

KEY_FIELDS = {"BRNCH": "int", "ORDER": "long"}
OLDEST_FIELDS = {"TORVAL": "string"}
OLD_FIELDS = {"RETIRED": "string", "CUSNO": "int", "DLVRCD": "string"}
NEW_FIELDS = {
    "DLVRCD": "string",
    "CUSNO": "long",
    "TORVAL": "double",
    "RUSH": "boolean",
}


@pytest.fixture(scope="module")
def registry(spark, tmp_path_factory):
    registry = SchemaRegistry(Folder(spark, tmp_path_factory.mktemp("schemas")))
    for key_or_value, fields in (
        ("key", KEY_FIELDS),
        ("value", OLDEST_FIELDS),
        ("value", OLD_FIELDS),
        ("value", NEW_FIELDS),
    ):
        registry.register({("oeordh", key_or_value): fields})
    return registry


@pytest.fixture(scope="module")
def frame(spark, registry):
    avro = spark._jvm.org.apache.avro

    def encode(fields: dict[str, str], *values) -> bytes:
        avro_fields = [
            {"name": name, "type": ["null", avro_type]}
            for name, avro_type in fields.items()
        ]
        schema_json = json.dumps(
            {"type": "record", "name": "Row", "fields": avro_fields}
        )
        schema = avro.Schema.Parser().parse(schema_json)
        union_values = (
            None if v is None else {avro_type: v}
            for avro_type, v in zip(fields.values(), values)
        )
        record_json = json.dumps(dict(zip(fields, union_values)))
        decoder = avro.io.DecoderFactory.get().jsonDecoder(schema, record_json)
        record = avro.generic.GenericDatumReader(schema).read(None, decoder)
        output_stream = spark._jvm.java.io.ByteArrayOutputStream()
        encoder = avro.io.EncoderFactory.get().directBinaryEncoder(output_stream, None)
        avro.generic.GenericDatumWriter(schema).write(record, encoder)
        [schema_id] = (v.schema_id for v in registry.versions if v.fields == fields)
        return struct.pack(">bI", 0, schema_id) + output_stream.toByteArray()

    return encode


def _decode_payloads(spark, registry, payloads: list) -> list:
    rows = [(index, None, payload) for index, payload in enumerate(payloads)]
    messages_df = spark.createDataFrame(
        rows, "n int, msg_key binary, payload binary"
    ).coalesce(1)
    return sorted(decode_frames(messages_df, registry, "oeordh").collect())


def test_mixed_schema_versions_decode_to_latest_schema(spark, registry, frame):
    new_records = [
        ("C1", 30000000064356, 19.95, True),
        ("", -(2**63), -1e300, False),
        ("é\U0001d400" * 5000, 2**63 - 1, 5e-324, None),
        (None, None, None, None),
    ]
    payloads = [
        frame(OLD_FIELDS, "gone", -64, "H1"),
        *(frame(NEW_FIELDS, *values) for values in new_records),
    ]
    rows = _decode_payloads(spark, registry, payloads)
    assert [row.value for row in rows] == [("H1", -64, None, None), *new_records]
    assert [row.value_schema_id for row in rows] == [3, 4, 4, 4, 4]


def test_invalid_frames_are_flagged_without_affecting_valid_frames(
    spark, registry, frame
):
    valid_frame = frame(NEW_FIELDS, "é", 300, 1.5, True)
    expected_faults = {
        valid_frame[:length]: "damaged" for length in range(5, len(valid_frame))
    } | {
        valid_frame: None,
        valid_frame + b"\0": "damaged",
        valid_frame.replace("é".encode(), b"\xff\xfe"): "damaged",
        valid_frame[:5] + b"\2" + b"\xff" * 12: "damaged",
        None: "empty",
        b"": "not a frame",
        b'{"CUSNO": 1}': "not a frame",
        b"\0\xff\0\0\4" + valid_frame[5:]: "unusable schema",
        frame(OLDEST_FIELDS, "19.95"): "unusable schema",
    }
    rows = _decode_payloads(spark, registry, list(expected_faults))
    assert [row.value_fault for row in rows] == list(expected_faults.values())
    assert [row.value for row in rows if row.value] == [("é", 300, 1.5, True)]


def test_sink_ingests_binary_kafka_records(spark, registry, frame, data_folder):
    folder = data_folder(setup_files=b.make_field_specs())
    kafka_schema = (
        "partition int, offset bigint, timestamp timestamp, key binary, value binary"
    )
    records = [
        (
            0,
            1,
            b.CLOCK,
            frame(KEY_FIELDS, b.BRANCH, 1),
            frame(OLD_FIELDS, None, 7, "C1"),
        ),
        (0, 2, b.CLOCK, frame(KEY_FIELDS, b.BRANCH, 2), b"\xab"),
    ]
    spark.createDataFrame(records, kafka_schema).coalesce(1).write.parquet(
        f"{folder}/oeordh"
    )

    class FileBackedKafkaTables(KafkaTables):
        def records(self, topic):
            return spark.readStream.schema(kafka_schema).parquet(f"{folder}/{topic}")

    sink = HeaderSink(
        FileBackedKafkaTables(spark, folder, "unused", wire_schemas=registry)
    ).drain()
    assert collect_sorted_rows(sink.result().select("order_no", "cusno", "dlvrcd")) == [
        (1, 7, "C1")
    ]
    assert column(sink.dead_letters(), "reason", by="payload") == {"AB": "malformed"}


def test_archived_frame_decoding_matches_avro_library(spark):
    folder = require_sample_folder("sf0.001")
    avro = spark._jvm.org.apache.avro
    decoded = erp_binary_feed_decode(spark, folder).toArrow()
    assert decoded.num_rows == run_sql(folder, "FROM erp_frames").num_rows
    assert decoded["fault"].null_count > 0.8 * decoded.num_rows
    headers_sql = """FROM erp_frames
        JOIN decoded USING (kafka_topic, kafka_partition, kafka_offset)
        JOIN erp_schemas USING (schema_id)
        WHERE kafka_topic = 'oeordh' AND fault IS NULL AND key_fault IS NULL"""
    rows = run_sql(folder, headers_sql, decoded=decoded).to_pylist()
    assert len({row["schema_id"] for row in rows}) > 1
    for row in rows:
        reader = avro.generic.GenericDatumReader(
            avro.Schema.Parser().parse(row["schema_text"])
        )
        input_stream = spark._jvm.java.io.ByteArrayInputStream(row["value_frame"][5:])
        record = reader.read(
            None, avro.io.DecoderFactory.get().directBinaryDecoder(input_stream, None)
        )
        non_null_fields = {
            k: v for k, v in json.loads(record.toString()).items() if v is not None
        }
        expected = json.loads(row["record_key"]) | non_null_fields
        actual = [row[name] for name in ("order_no", "cusno", "dlvrcd", "torval")]
        assert actual == [
            expected.get(name) for name in ("ORDER", "CUSNO", "DLVRCD", "TORVAL")
        ]
