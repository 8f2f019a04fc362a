"""Schema registry for the ERP feeds, stored as JSON documents in an output directory."""

import json
from collections import defaultdict
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from dockclock.operators.erp_messages import FeedSchema
from dockclock.sources.folders import Folder

SCHEMAS_DIR = "_schemas"

# Field names and types, keyed by topic and side ("key" or "value").
Schemas = dict[tuple[str, str], dict[str, str]]

# Schemas are collected to the driver to build query plans. Exceeding these limits means bad input.
MAX_DECLARED_FIELDS = 100_000
MAX_SCHEMA_VERSIONS = 10_000


class SchemaVersion(NamedTuple):
    """A version of a topic's key or value schema. ``fields`` maps names to types, in order."""

    schema_id: int
    topic: str
    side: str
    fields: dict[str, str]


def collect_declared_schemas(declared_fields_df: DataFrame) -> Schemas:
    """Collect declared fields into schemas. A duplicate field name keeps its first type."""
    rows = declared_fields_df.orderBy("kafka_topic", "side", "field_no").take(
        MAX_DECLARED_FIELDS + 1
    )
    if len(rows) > MAX_DECLARED_FIELDS:
        raise ValueError(f"more than {MAX_DECLARED_FIELDS} fields are declared")
    schemas = defaultdict(dict)
    for row in rows:
        schemas[row.kafka_topic, row.side].setdefault(row.field_name, row.field_type)
    return dict(schemas)


class SchemaHistory:
    """All schema versions of the feeds. Schema IDs are immutable once assigned."""

    def __init__(self, versions: list[SchemaVersion]):
        self.versions = versions

    def history(self, topic: str, side: str) -> list[SchemaVersion]:
        """Return all versions of a topic's key or value schema, oldest first."""
        return [v for v in self.versions if (v.topic, v.side) == (topic, side)]

    def latest(self, topic: str, side: str) -> dict[str, str]:
        """Return the fields of the latest version, or an empty dict if none is registered."""
        history = self.history(topic, side)
        return history[-1].fields if history else {}

    def feed(self, topic: str) -> FeedSchema:
        """Return the latest key and value schemas, used to decode a topic's messages."""
        return FeedSchema(topic, self.latest(topic, "key"), self.latest(topic, "value"))


def parse_registry_export(subjects_df: DataFrame) -> SchemaHistory:
    """Parse an export of the producers' registry, expecting Avro records of nullable primitives."""
    rows = subjects_df.orderBy("schema_version", "schema_id").take(
        MAX_SCHEMA_VERSIONS + 1
    )
    if len(rows) > MAX_SCHEMA_VERSIONS:
        raise ValueError(
            f"more than {MAX_SCHEMA_VERSIONS} schema versions are registered"
        )
    versions = []
    for row in rows:
        topic, _, side = row.subject.rpartition("-")
        avro_schema = json.loads(row.schema_text)
        fields = {field["name"]: field["type"][1] for field in avro_schema["fields"]}
        versions.append(SchemaVersion(row.schema_id, topic, side, fields))
    return SchemaHistory(versions)


class SchemaRegistry(SchemaHistory):
    """A schema history persisted in an output directory."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.revision, content = folder.latest_document(SCHEMAS_DIR)
        super().__init__(
            [SchemaVersion(**version) for version in content.get("versions", [])]
        )

    def register(self, schemas: Schemas) -> Self:
        """Register a new version of each schema that differs from its latest version."""
        previous_count = len(self.versions)
        for (topic, side), fields in schemas.items():
            if list(fields.items()) != list(self.latest(topic, side).items()):
                self.versions.append(
                    SchemaVersion(len(self.versions) + 1, topic, side, fields)
                )
        if len(self.versions) > previous_count:
            self.revision += 1
            content = {"versions": [version._asdict() for version in self.versions]}
            self.folder.publish_document(SCHEMAS_DIR, self.revision, content)
        return self
