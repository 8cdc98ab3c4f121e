"""The schema registry as a table.

A registry is a small table ``schema_id, subject, version, schema_json, refs``
where ``refs`` names other registered schemas (by full name, subject and
version) that a schema uses. It is metadata, not data: it is read once on the
driver, checked to be small, and turned into self-contained schema text that
travels to the tasks inside the plan.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.avro_schema import Node, SchemaError, parse_schema, resolvable, to_json
from tidewater.sources import files


REGISTRY_COLUMNS = ["schema_id", "subject", "version", "schema_json", "refs"]


@dataclass(frozen=True)
class RegisteredSchema:
    schema_id: int
    subject: str
    version: int
    schema_json: str
    refs: tuple[tuple[str, str, int], ...]


class Registry:
    """Registered schemas by id and by (subject, version), with references resolved."""

    def __init__(self, rows: list[RegisteredSchema]):
        self.rows = sorted(rows, key=lambda r: (r.schema_id, r.subject, r.version))
        self._by_sv = {(r.subject, r.version): r for r in self.rows}
        self._by_id: dict[int, RegisteredSchema] = {}
        for r in self.rows:
            self._by_id.setdefault(r.schema_id, r)
        self._nodes: dict[int, Node] = {}

    @property
    def ids(self) -> list[int]:
        return sorted(self._by_id)

    def entry(self, schema_id: int) -> RegisteredSchema:
        return self._by_id[schema_id]

    def latest(self, subject: str) -> RegisteredSchema:
        versions = [r for r in self.rows if r.subject == subject]
        if not versions:
            raise KeyError(subject)
        return max(versions, key=lambda r: r.version)

    def _parse(self, row: RegisteredSchema, named: dict[str, Node], depth: int = 0) -> Node:
        if depth > 32:
            raise SchemaError("reference chain too deep")
        for name, subject, version in row.refs:
            if name in named:
                continue
            ref = self._by_sv.get((subject, version))
            if ref is None:
                raise SchemaError(f"reference {name} -> {subject} v{version} is not registered")
            self._parse(ref, named, depth + 1)
        return parse_schema(row.schema_json, named)

    def node(self, schema_id: int) -> Node:
        """Parsed schema of an id, its references resolved by full name."""
        if schema_id not in self._nodes:
            self._nodes[schema_id] = self._parse(self._by_id[schema_id], {})
        return self._nodes[schema_id]

    def inlined_json(self, schema_id: int) -> str:
        """Self-contained schema text of an id, references inlined."""
        return json.dumps(to_json(self.node(schema_id)))

    def readable_ids(self, reader: Node) -> list[int]:
        """Ids whose schema resolves to ``reader``."""
        out = []
        for sid in self.ids:
            try:
                if resolvable(self.node(sid), reader):
                    out.append(sid)
            except SchemaError:  # not a schema that the codec reads
                continue
        return out


def registry_rows(df: DataFrame) -> list[RegisteredSchema]:
    """Collect a registry table to the driver: one small row per registered schema version, however long the logs are."""
    rows = df.select(*REGISTRY_COLUMNS).collect()
    out = []
    for r in rows:
        refs = tuple((x["name"], x["subject"], int(x["version"])) for x in (r["refs"] or []))
        out.append(RegisteredSchema(int(r["schema_id"]), r["subject"], int(r["version"]), r["schema_json"], refs))
    return out


_CACHE: dict[tuple, Registry] = {}


def _fingerprint(spark: SparkSession, path: str) -> tuple:
    """Path, size and modification time of every file of the registry table."""
    return tuple(sorted(files.list_files(spark, path)))


def load_registry(spark: SparkSession, path: str) -> Registry:
    """The registry table at ``path``, read again whenever its files change.

    Reading is a small Spark job; the parsed registry is kept per application
    and reused while the table's files (names, sizes, modification times)
    stay the same, so a re-registered schema is seen by the next call.
    """
    key = (spark.sparkContext.applicationId, path, _fingerprint(spark, path))
    if key not in _CACHE:
        _CACHE[key] = Registry(registry_rows(spark.read.parquet(path)))
    return _CACHE[key]


def registry_frame(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*REGISTRY_COLUMNS).withColumn("schema_id", F.col("schema_id").cast("int"))


def subject_name(topic: str, record_full_name: str | None = None) -> str:
    """Registry subject of a topic's values.

    With no record name it is the topic naming, ``<topic>-value``; with the
    full name of the record (``namespace.name``) it is the record naming,
    ``<topic>-<full name>``, which lets one topic carry several record types.
    """
    return f"{topic}-value" if record_full_name is None else f"{topic}-{record_full_name}"
