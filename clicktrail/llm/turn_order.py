"""Conversations in order, however long: numbering their turns, and hashing what belongs together."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Numbers of one sorted partition share the bits above these.
PIECE_BITS = 33


def in_order(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` of all turns, and a ``number`` that rises in their order.

    Turns are ordered by ``turn`` (any type with an order; null first), equal ones by role and
    text. Partitions hold even ranges of that order, so a long conversation spans several.
    Another run may number otherwise: store the result before using it twice.
    """
    place = ("conv_id", "turn", "role", "text", "copy")  # copies differ in nothing else, and may be many
    numbered = turns.select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("copy"))
    ordered = numbered.repartitionByRange(*place).sortWithinPartitions(*place)
    return ordered.drop("copy").withColumn("number", F.monotonically_increasing_id())


def joined_digests(rows: DataFrame, keys: tuple[str, ...], value: str, separator: str) -> DataFrame:
    """``keys`` and ``sha256``, the hash of each key's values joined by ``separator``.

    The rows of a key have to follow each other in one partition, in order. SHA-256 takes its
    input in sequence, so one task reads a key's rows, but never holds more than a batch of them.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = state = None
        for batch in batches:
            done = []
            for *found, text in zip(*(batch[name].to_pylist() for name in (*keys, value)), strict=True):
                if found != key:
                    if state:
                        done.append((*key, state.hexdigest()))
                    key, state = found, hashlib.sha256(text.encode())
                else:
                    state.update((separator + text).encode())
            yield batch_of(done)
        if state:
            yield batch_of([(*key, state.hexdigest())])

    types = {name: rows.schema[name].dataType.simpleString() for name in keys}
    fields = pa.schema([*((name, {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]) for name, kind in types.items()), ("sha256", pa.string())])

    def batch_of(done: list[tuple]) -> pa.RecordBatch:
        columns = zip(*done, strict=True) if done else [()] * len(fields)
        return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, fields, strict=True)], schema=fields)

    schema = ", ".join([*(f"{name} {kind}" for name, kind in types.items()), "sha256 string"])
    return rows.select(*keys, value).mapInArrow(digest, schema)
