"""Avro schema model: parsing, named references, resolution and Spark types.

Schemas arrive as JSON text from a registry table. Parsing turns them into a
small tree of :class:`Node` objects with every named reference replaced by the
node it names, so the codec never looks names up while it runs. The types are those
of the message schemas: int, long, double, string, records, arrays and unions; others
are refused when a job is planned.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import types as T

PRIMITIVES = {
    "null": T.NullType(),
    "int": T.IntegerType(),
    "long": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
}


class SchemaError(ValueError):
    """A schema is not valid Avro, or uses a construct this codec does not read."""


@dataclass(eq=False)
class Node:
    """One Avro type. ``kind`` is a primitive name, ``record``, ``array`` or ``union``."""

    kind: str
    name: str | None = None  # full name of a record
    fields: list[Field] = field(default_factory=list)  # record
    items: Node | None = None  # array
    branches: list[Node] = field(default_factory=list)  # union

    @property
    def short_name(self) -> str | None:
        return None if self.name is None else self.name.rsplit(".", 1)[-1]


@dataclass(eq=False)
class Field:
    name: str
    type: Node
    has_default: bool = False
    default: Any = None


def _full_name(name: str, namespace: str | None) -> str:
    if "." in name or not namespace:
        return name
    return f"{namespace}.{name}"


def parse_schema(text_or_obj: Any, named: dict[str, Node] | None = None) -> Node:
    """Parse schema JSON (text or decoded object) into a :class:`Node` tree.

    ``named`` maps full names of already-parsed schemas (references) to their
    nodes; names defined while parsing are added to it.
    """
    obj = json.loads(text_or_obj) if isinstance(text_or_obj, str) else text_or_obj
    return _parse(obj, named if named is not None else {}, None)


def _parse(obj: Any, named: dict[str, Node], namespace: str | None) -> Node:
    if isinstance(obj, str):
        if obj in PRIMITIVES:
            return Node(obj)
        full = _full_name(obj, namespace)
        for candidate in (full, obj):
            if candidate in named:
                return named[candidate]
        raise SchemaError(f"unknown type name {obj!r}")
    if isinstance(obj, list):
        branches = [_parse(b, named, namespace) for b in obj]
        if any(b.kind == "union" for b in branches):
            raise SchemaError("a union may not contain a union")
        return Node("union", branches=branches)
    if not isinstance(obj, dict) or "type" not in obj:
        raise SchemaError(f"not a schema: {obj!r}")
    kind = obj["type"]
    if isinstance(kind, (dict, list)):
        return _parse(kind, named, namespace)
    if kind in PRIMITIVES:
        return Node(kind)
    if kind == "array":
        return Node("array", items=_parse(obj["items"], named, namespace))
    if kind == "record":
        ns = obj.get("namespace", namespace)
        full = _full_name(obj["name"], ns)
        inner_ns = full.rsplit(".", 1)[0] if "." in full else None
        node = Node("record", name=full)
        for f in obj["fields"]:
            if isinstance(f.get("default"), dict):
                raise SchemaError(f"default of field {f['name']!r} is a record")
            ftype = _parse(f["type"], named, inner_ns)
            node.fields.append(Field(f["name"], ftype, "default" in f, f.get("default")))
        named[full] = node  # known only now, so a record can't hold itself
        return node
    if isinstance(kind, str):
        # A named type written as {"type": "demo.Customer"}.
        return _parse(kind, named, namespace)
    raise SchemaError(f"unsupported type {kind!r}")


def parse_with_references(schema_json: str, references: list[str]) -> Node:
    """Parse ``schema_json`` after the schemas it refers to, given in dependency order."""
    named: dict[str, Node] = {}
    for ref in references:
        parse_schema(ref, named)
    return parse_schema(schema_json, named)


def to_json(node: Node) -> Any:
    """Render a parsed tree back to self-contained schema JSON (references inlined)."""
    seen: set[str] = set()

    def go(n: Node) -> Any:
        if n.kind in PRIMITIVES:
            return n.kind
        if n.kind == "array":
            return {"type": "array", "items": go(n.items)}
        if n.kind == "union":
            return [go(b) for b in n.branches]
        if n.name in seen:
            return n.name
        seen.add(n.name)
        out_fields = []
        for f in n.fields:
            d = {"name": f.name, "type": go(f.type)}
            if f.has_default:
                d["default"] = f.default
            out_fields.append(d)
        return {"type": "record", "name": n.name, "fields": out_fields}

    return go(node)


def keep_fields(node: Node, paths: list[str]) -> Node:
    """A reader schema with only the given record fields, for decoding fewer columns.

    ``paths`` name fields of the record under ``node`` (through arrays and
    unions), nested fields with dots: ``["order_id", "products.uuid"]``. The
    result reads the same bytes; the fields left out are skipped.
    """
    tree: dict = {}
    for p in paths:
        cur = tree
        for part in p.split("."):
            cur = cur.setdefault(part, {})

    def go(n: Node, want: dict) -> Node:
        if n.kind == "array":
            return Node("array", items=go(n.items, want))
        if n.kind == "union":
            return Node("union", branches=[go(b, want) if b.kind != "null" else b for b in n.branches])
        if n.kind != "record" or not want:
            return n
        kept = [Field(f.name, go(f.type, want[f.name]), f.has_default, f.default) for f in n.fields if f.name in want]
        missing = set(want) - {f.name for f in n.fields}
        if missing:
            raise SchemaError(f"{n.name} has no field {sorted(missing)}")
        return Node("record", name=n.name, fields=kept)

    return go(node, tree)


# ---------------------------------------------------------------- resolution


def members(node: Node) -> list[Node]:
    """The branches of a union that hold values."""
    return [b for b in node.branches if b.kind != "null"]


def branch_for(writer: Node, reader: Node) -> Node | None:
    """The reader type that takes values of ``writer``: a union's first fitting branch or the type itself."""
    for b in reader.branches if reader.kind == "union" else [reader]:
        if writer.kind == b.kind and (writer.kind != "record" or writer.short_name == b.short_name):
            return b
    return None


def resolvable(writer: Node, reader: Node) -> bool:
    """Whether data written with ``writer`` can be read as ``reader`` (for a writer's union: some of it)."""
    if writer.kind == "union":
        return any(resolvable(b, reader) for b in writer.branches)
    target = branch_for(writer, reader)
    if target is None:
        return False
    if writer.kind == "array":
        return resolvable(writer.items, target.items)
    written = {f.name: f.type for f in writer.fields}
    return all(resolvable(written[f.name], f.type) if f.name in written else f.has_default for f in target.fields)


# ------------------------------------------------------------- Spark types


def spark_type(node: Node) -> T.DataType:
    """The Spark type a decoded value of ``node`` has, with the conventions of ``from_avro``."""
    if node.kind == "array":
        return T.ArrayType(spark_type(node.items), True)
    if node.kind == "record":
        return T.StructType([T.StructField(f.name, spark_type(f.type), True) for f in node.fields])
    if node.kind == "union":
        kept = members(node)
        if len(kept) == 1:
            return spark_type(kept[0])
        return T.StructType([T.StructField(f"member{i}", spark_type(b), True) for i, b in enumerate(kept)])
    return PRIMITIVES[node.kind]
