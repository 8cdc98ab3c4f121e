"""tidewater: Avro message ingestion, decoding and publishing on Spark.

Reads Kafka-style message logs (a broker topic or a Parquet log table),
decodes Avro payloads with a fixed schema or by the registry id in each
message's header, routes rows to a raw zone and a dead-letter zone, keeps
curated tables current, audits logs, and encodes tables back into messages.
"""

__version__ = "0.1.0"
