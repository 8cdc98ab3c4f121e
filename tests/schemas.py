"""Schemas and a registry table built by the tests (namespace ``demo``)."""

import json

PRODUCT_V1 = {"type": "record", "name": "Product", "fields": [
    {"name": "name", "type": "string"}, {"name": "price", "type": "double"}]}
PRODUCT_V2 = {"type": "record", "name": "Product", "fields": [
    {"name": "name", "type": "string"}, {"name": "price", "type": "double"},
    {"name": "uuid", "type": ["null", "int"], "default": 1123}]}


def orders(product):
    return {"type": "array", "items": {"type": "record", "name": "Order", "fields": [
        {"name": "order_id", "type": "long"}, {"name": "customer", "type": "string"},
        {"name": "description", "type": "string"}, {"name": "price", "type": "double"},
        {"name": "products", "type": {"type": "array", "items": product}}]}}


ORDERS_V1 = json.dumps(orders(PRODUCT_V1))
ORDERS_V2 = json.dumps(orders(PRODUCT_V2))
CUSTOMER = json.dumps({"type": "record", "namespace": "demo", "name": "Customer", "fields": [
    {"name": "customer_id", "type": "int"}, {"name": "customer_name", "type": "string"},
    {"name": "customer_email", "type": "string"}, {"name": "customer_address", "type": "string"}]})
PRODUCT = json.dumps({"type": "record", "namespace": "demo", "name": "Product", "fields": [
    {"name": "product_id", "type": "int"}, {"name": "product_name", "type": "string"},
    {"name": "product_price", "type": "double"}]})
ALL_TYPES = json.dumps({"type": "record", "namespace": "demo", "name": "AllTypes", "fields": [
    {"name": "oneof_type", "type": ["demo.Customer", "demo.Product"]}]})

REGISTRY_ROWS = [
    (1, "orders-value", 1, ORDERS_V1, []),
    (2, "orders-value", 2, ORDERS_V2, []),
    (3, "mixed-demo.Customer", 1, CUSTOMER, []),
    (4, "mixed-demo.Product", 1, PRODUCT, []),
    (5, "mixed-demo.AllTypes", 1, ALL_TYPES, [
        ("demo.Customer", "mixed-demo.Customer", 1), ("demo.Product", "mixed-demo.Product", 1)]),
]
REGISTRY_DDL = (
    "schema_id int, subject string, version int, schema_json string, "
    "refs array<struct<name:string,subject:string,version:int>>"
)

# Hex shorthands: ORD is customer "Al", description "x", price 12.5; PRD is name "p", price 2.5.
ORD = "04416C" + "0278" + "0000000000002940"
PRD = "0270" + "0000000000000440"

# Byte vectors made up for the tests, including deliberately broken ones:
# (name, value hex or None, rows under the fixed v2 ingest, error when read by schema id)
VECTORS = [
    ("v2_uuid_set", "0000000002" + "02" + "02" + ORD + "02" + PRD + "02C611" + "00" + "00", 1, None),
    ("v2_uuid_null", "0000000002" + "02" + "02" + ORD + "02" + PRD + "00" + "00" + "00", 1, None),
    ("v1", "0000000001" + "02" + "02" + ORD + "02" + PRD + "00" + "00", 0, None),
    ("two_orders", "0000000002" + "04" + "02" + ORD + "00" + "04" + ORD + "00" + "00", 2, None),
    ("negative_block", "0000000002" + "01" + "1E" + "02" + ORD + "00" + "00", 1, None),
    ("trailing_byte", "0000000002" + "02" + "02" + ORD + "00" + "00" + "FF", 1, None),
    ("empty_array", "0000000002" + "00", 0, None),
    ("truncated", "0000000002" + "02" + "02" + ORD + "00", 0, "malformed"),
    ("header_only", "0000000002", 0, "too_short"),
    ("null_value", None, 0, "tombstone"),
    ("no_header", "02" + "02" + ORD + "02" + PRD + "02C611" + "00" + "00", 0, "bad_magic"),
    ("wrong_magic", "0100000002" + "02" + "02" + ORD + "00" + "00", 1, "bad_magic"),
    ("unknown_id", "0000000063" + "02" + "02" + ORD + "00" + "00", 1, "unknown_schema"),
    ("union_index", "0000000002" + "02" + "02" + ORD + "02" + PRD + "04" + "00" + "00", 0, "malformed"),
    ("customer", "0000000005" + "00" + "0A" + "0263" + "0265" + "0261", 0, "incompatible_schema"),
    ("product", "0000000005" + "02" + "0A" + "0270" + "0000000000001640", 0, "incompatible_schema"),
]


def vector_bytes(hexstr):
    return None if hexstr is None else bytes.fromhex(hexstr)
