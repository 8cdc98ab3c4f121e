"""The Kafka source options, checked on a stand-in reader (no broker or connector needed)."""

import json
from tidewater.sources import kafka


class RecordingReader:
    """Stand-in for a DataFrame reader that records the format and options it is given."""

    def __init__(self):
        self.fmt = None
        self.opts = {}

    def format(self, fmt):
        self.fmt = fmt
        return self

    def option(self, key, value):
        self.opts[key] = value
        return self


def test_subscribe_options():
    r = kafka._with_options(RecordingReader(), "broker:9092", ["shop.orders", "shop.orders.backfill"],
                            {"startingOffsets": "earliest", "maxOffsetsPerTrigger": "1000"})
    assert r.fmt == "kafka"
    assert r.opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "shop.orders,shop.orders.backfill",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "1000",
    }


def streams_lag(spark, tables):
    from tidewater.plans.log_audit import consumer_lag

    return consumer_lag(spark, tables).collect()
