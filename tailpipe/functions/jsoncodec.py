"""JSON codec for batched vehicle messages.

A message is one JSON array of vehicle records.  Decoding is permissive and
typed by the record schema: a bare object counts as a one-element array; a
null, empty or unparsable text, or an array holding an element that is
neither an object nor null, decodes to null (its good records are lost too);
a field that is missing, null or of the wrong JSON type decodes to null,
except that NaN and Infinity, bare or quoted, decode to those doubles.
Field names are case-sensitive and unknown fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tailpipe.schema import MESSAGE_SCHEMA, RECORD_FIELDS


def decode_text(text: Column | str, schema=MESSAGE_SCHEMA) -> Column:
    """array<struct> of the records in a JSON text, null when it does not decode."""
    text = F.col(text) if isinstance(text, str) else text
    return F.from_json(text, schema, {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true"})


def decode_bytes(value: Column | str, schema=MESSAGE_SCHEMA) -> Column:
    """Decode a UTF-8 JSON payload held as bytes."""
    value = F.col(value) if isinstance(value, str) else value
    return decode_text(value.cast("string"), schema)


def record_count(records: Column) -> Column:
    """Elements of a decoded array, null elements included; null when undecodable."""
    return F.when(records.isNotNull(), F.size(records))


def object_count(records: Column) -> Column:
    """Non-null elements of a decoded array; null when undecodable."""
    return F.when(records.isNotNull(), F.size(F.filter(records, lambda r: r.isNotNull())))


def encode_records(records: Column) -> Column:
    """UTF-8 bytes of a JSON array of records; nulls written as null.

    NaN and infinities are written as the quoted words, which decode back to
    the same doubles.
    """
    return F.encode(F.to_json(records, {"ignoreNullFields": "false"}), "UTF-8")


def record_struct(fields=RECORD_FIELDS) -> Column:
    """The record fields of a flat row as one struct, in record order."""
    return F.struct(*[F.col(c) for c in fields])
