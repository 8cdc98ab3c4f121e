"""Encode operator: a struct or array column to Avro binary.

The value column must already have the shape of the schema (``spark_type`` of
it). A value that breaks the schema, such as a null in a required field or an
int out of range, raises by default (the job fails and the commit protocol
keeps its output from appearing); with ``on_error="null"`` it gives a null
body instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewater.functions.avro import avro_encode
from tidewater.operators.avro_schema import Node
from tidewater.operators.decode import spread_for_python


def encode_column(df: DataFrame, value_col: str, schema: Node, out_col: str, on_error: str = "raise") -> DataFrame:
    """Append ``out_col`` (binary): ``value_col`` encoded as one datum of ``schema``, with no header."""
    return spread_for_python(df).withColumn(out_col, avro_encode(value_col, schema, on_error=on_error))
