"""Vectorized decoder for flat Avro records whose fields are all nullable primitives.

The ERP feeds use nothing else, so the cluster does not need the spark-avro package. Each batch is
decoded field by field with one cursor per record, so no Python code runs per record.
"""

import sys
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ARROW_TYPES = {
    "double": pa.float64(),
    "long": pa.int64(),
    "int": pa.int32(),
    "string": pa.binary(),
    "boolean": pa.bool_(),
}

_MAX_VARINT_BYTES = 10


class _BatchDecoder:
    """Decoder that tracks a read offset (``at``) and a validity flag (``sound``) per record."""

    def __init__(self, records: pa.Array):
        records = records.cast(pa.large_binary())
        _, offsets, data = records.buffers()
        bounds = np.frombuffer(offsets, np.int64)[records.offset :][: len(records) + 1]
        self.at, self.end = bounds[:-1], bounds[1:]
        self.data = np.append(
            np.frombuffer(data or b"", np.uint8), np.zeros(8, np.uint8)
        )
        self.sound = np.ones(len(records), bool)

    def advance(self, sizes: np.ndarray) -> np.ndarray:
        """Advance the cursors and return their previous offsets. An overrun invalidates a record."""
        start = self.at
        self.sound &= (sizes >= 0) & (sizes <= self.end - start)
        self.at = start + np.where(self.sound, sizes, 0)
        return start

    def integers(self, present: np.ndarray) -> np.ndarray:
        """Decode one zigzag varint per record, returning 0 where ``present`` is false."""
        encoded = np.zeros(len(present), np.uint64)
        for byte_index in range(_MAX_VARINT_BYTES):
            byte = np.where(present, self.data[self.advance(present)], 0)
            encoded |= (byte & 0x7F).astype(np.uint64) << np.uint64(7 * byte_index)
            present = (byte >= 0x80) & self.sound
            if not present.any():
                break
        self.sound &= ~present
        return (encoded >> 1).astype(np.int64) ^ -(encoded & 1).astype(np.int64)

    def field(self, field_type: str) -> pa.Array:
        """Decode the next field of every record."""
        union_index = self.integers(self.sound.copy())
        self.sound &= (union_index == 0) | (union_index == 1)
        present = union_index == 1
        if field_type == "string":
            start = self.advance(self.integers(present))
            # Split the buffer at every start and end offset; even-indexed slices are the strings.
            offsets = np.column_stack([start, self.at]).ravel()
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
            slices = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
            return slices.take(pa.array(np.arange(0, len(offsets), 2), mask=~present))
        if field_type == "double":
            byte_indices = self.advance(8 * present)[:, None] + np.arange(8)
            values = self.data[byte_indices].view("<f8").ravel()
        elif field_type == "boolean":
            values = self.data[self.advance(present)] != 0
        else:
            values = self.integers(present)
            self.sound &= (field_type == "long") | (values == values.astype(np.int32))
        return pa.array(values, mask=~present)


def _decode_with_schema(
    records: pa.Array,
    writer_schema: Mapping[str, str],
    reader_schema: Mapping[str, str],
) -> pa.StructArray:
    decoder = _BatchDecoder(records)
    decoded = {
        name: decoder.field(field_type) for name, field_type in writer_schema.items()
    }
    columns = [
        decoded.get(name, pa.nulls(len(records))).cast(
            ARROW_TYPES[field_type], safe=False
        )
        for name, field_type in reader_schema.items()
    ]
    is_corrupt = ~decoder.sound | (decoder.at != decoder.end)
    return pa.StructArray.from_arrays(
        columns, list(reader_schema), mask=pa.array(is_corrupt)
    )


def decode_avro_records(
    records: pa.Array,
    schema_ids: pa.Array,
    writer_schemas: Mapping[int, Mapping[str, str]],
    reader_schema: Mapping[str, str],
) -> pa.StructArray:
    """Decode each record with its writer schema and map the fields to ``reader_schema`` by name.

    Fields missing from the writer schema are null, and strings are returned as bytes. Records that
    are truncated, have trailing bytes or have an unknown schema ID are returned as null.
    """
    ids = schema_ids.fill_null(0).to_numpy()
    chunks = [
        pa.nulls(
            1, pa.struct({name: ARROW_TYPES[t] for name, t in reader_schema.items()})
        )
    ]
    take_indices = np.zeros(len(ids), np.int64)
    for schema_id, writer_schema in writer_schemas.items():
        row_indices = np.flatnonzero(ids == schema_id)
        if row_indices.size:
            take_indices[row_indices] = sum(map(len, chunks)) + np.arange(
                row_indices.size
            )
            chunks.append(
                _decode_with_schema(
                    records.take(row_indices), writer_schema, reader_schema
                )
            )
    return pa.concat_arrays(chunks).take(take_indices)
