"""Stored warehouse tables: ``<root>/<layer>/<name>`` in a file format (Parquet by default).

A table consists of parts, folders below its own, and ``<root>/changes`` tells
which parts count. New rows are always written beside the old ones. A change
of one or several tables is then noted in a single file, so that readers see
all of it or nothing, and only after that are replaced rows erased. What a
stopped change leaves behind is erased when the next one begins. One change
runs at a time.

Schemas are checked before anything is written.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ridemart.model import declared

CHANGES = "changes"
STATE = T.StructType([
    T.StructField("number", T.LongType()), T.StructField("layer", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("parts", T.ArrayType(T.StringType())), T.StructField("erase", T.ArrayType(T.StringType())),
])


class SchemaMismatch(ValueError):
    """A write whose column names, order or types differ from the declaration."""


def schema_text(schema: T.StructType) -> str:
    """``name:type`` pairs in column order with lower-case type names."""
    return ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in schema.fields)


def schema_mismatch(actual: T.StructType, expected: T.StructType) -> str | None:
    """Why ``actual`` differs from ``expected`` in names, order or types; None if it does not."""
    got, want = schema_text(actual), schema_text(expected)
    return None if got == want else f"schema {got} does not match declared {want}"


def table_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def table_states(spark: SparkSession, root: str) -> dict[tuple[str, str], T.Row]:
    """The latest state of every table below ``root``: its parts, and those still to be erased."""
    try:  # some rows for each change, so the list stays short
        noted = spark.read.schema(STATE).json(f"{root.rstrip('/')}/{CHANGES}").collect()
    except AnalysisException:  # nothing was ever stored
        return {}
    return {(row.layer, row.name): row for row in sorted(noted, key=lambda row: row.number)}


def part_paths(states: Mapping, root: str, layer: str, name: str) -> list[str]:
    """The folders that a table's rows are in; the table's own folder if no change is noted."""
    path = table_path(root, layer, name)
    state = states.get((layer, name))
    return [f"{path}/{part}" for part in state.parts] if state else [path]


def table_scan(spark: SparkSession, root: str, layer: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored table."""
    return spark.read.format(fmt).load(part_paths(table_states(spark, root), root, layer, name))


def scan_tables(spark: SparkSession, root: str, layer: str, names: Iterable[str], fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read several stored tables of a layer, all as they are at this moment."""
    states = table_states(spark, root)
    return {name: spark.read.format(fmt).load(part_paths(states, root, layer, name)) for name in names}


class Change:
    """New parts for some tables, to be seen together once ``commit`` has run."""

    def __init__(self, spark: SparkSession, root: str, tables: Iterable[tuple[str, str]], fmt: str = "parquet"):
        self.spark, self.root, self.fmt, self.tables = spark, root.rstrip("/"), fmt, list(tables)
        self.states = table_states(spark, root)
        self.number = max((row.number for row in self.states.values()), default=0)
        self.part = f"part-{uuid.uuid4().hex[:12]}"
        self.parts = {table: list(self.states[table].parts) if table in self.states else [] for table in self.tables}
        self.written: set[tuple[str, str]] = set()
        self._erase({table: self.states[table].erase for table in self.tables if table in self.states and self.states[table].erase})
        self._note({table: (parts, [self.part]) for table, parts in self.parts.items()})

    def write(self, df: DataFrame, layer: str, name: str, schema: T.StructType | None = None, keep: Sequence[str] = (),
              partition_by: Sequence[str] = ()) -> DataFrame:
        """Write new rows, which replace all parts but those in ``keep``; returns the new rows as stored.

        Rows of another schema are refused. Nullability is not compared: a
        computed key is non-nullable until stored.
        """
        problem = schema_mismatch(df.schema, schema if schema is not None else declared(layer, name))
        if problem:
            raise SchemaMismatch(f"{layer}.{name}: {problem}")
        path = f"{table_path(self.root, layer, name)}/{self.part}"
        packed = {"compression": "zstd"} if self.fmt == "parquet" else {}  # a third smaller than the default where ids are random text
        df.write.format(self.fmt).options(**packed).partitionBy(*partition_by).save(path)
        self.parts[layer, name] = [*keep, self.part]
        self.written.add((layer, name))
        return self.spark.read.format(self.fmt).load(path)

    def scan(self, layer: str, name: str) -> DataFrame:
        """A table as it will be after the change."""
        path = table_path(self.root, layer, name)
        return self.spark.read.format(self.fmt).load([f"{path}/{part}" for part in self.parts[layer, name]])

    def commit(self) -> None:
        """Make all that was written visible at once, then erase what it replaced."""
        replaced = {}
        for table in self.tables:
            before = self.states[table].parts if table in self.states else []
            replaced[table] = [part for part in before if part not in self.parts[table]]
        self._note({table: (self.parts[table], parts) for table, parts in replaced.items()})
        self._erase({table: parts for table, parts in replaced.items() if parts})

    def _note(self, states: Mapping[tuple[str, str], tuple[Sequence[str], Sequence[str]]]) -> None:
        """Note states of tables in one new file, which appears as a whole."""
        rows = [(self.number + 1, *table, list(parts), list(erase)) for table, (parts, erase) in states.items() if parts or erase]
        if rows:
            self.number += 1
            self.spark.createDataFrame(rows, STATE).coalesce(1).write.mode("append").json(f"{self.root}/{CHANGES}")

    def _erase(self, parts: Mapping[tuple[str, str], Sequence[str]]) -> None:
        """Overwrite parts that no longer count with no rows."""
        nothing = self.spark.createDataFrame([], "erased boolean").coalesce(1)
        paths = [f"{table_path(self.root, *table)}/{part}" for table, own in parts.items() for part in own]
        if paths:
            with ThreadPoolExecutor(max_workers=min(len(paths), 8)) as pool:
                list(pool.map(lambda path: nothing.write.mode("overwrite").format(self.fmt).save(path), paths))
            self._note({table: (self.parts[table], []) for table in parts})


def table_overwrite(df: DataFrame, root: str, layer: str, name: str,
                    schema: T.StructType | None = None, fmt: str = "parquet") -> str:
    """Replace all rows of a stored table; refuse rows of another schema. A stop leaves the old rows."""
    overwrite_all([(df, layer, name)], root, fmt, {(layer, name): schema} if schema is not None else None)
    return table_path(root, layer, name)


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A DataFrame with no rows and one partition."""
    return spark.createDataFrame([], schema).coalesce(1)


def table_reset(spark: SparkSession, root: str, layer: str, name: str,
                schema: T.StructType | None = None, fmt: str = "parquet") -> str:
    """Create a typed table with no rows, or empty an existing one."""
    schema = schema if schema is not None else declared(layer, name)
    return table_overwrite(empty_table(spark, schema), root, layer, name, schema, fmt)


def overwrite_all(writes: Sequence[tuple[DataFrame, str, str]], root: str, fmt: str = "parquet",
                  schemas: Mapping[tuple[str, str], T.StructType] | None = None) -> None:
    """Overwrite several independent tables, each ``(df, layer, name)``; readers see all new ones or none.

    Every schema is checked before any table is written; the writes then run
    as concurrent Spark jobs, so small tables do not leave the cluster idle
    while they are written one after another.
    """
    if not writes:
        return
    schemas = {(layer, name): (schemas or {}).get((layer, name)) or declared(layer, name) for _, layer, name in writes}
    for df, layer, name in writes:
        problem = schema_mismatch(df.schema, schemas[layer, name])
        if problem:
            raise SchemaMismatch(f"{layer}.{name}: {problem}")
    change = Change(writes[0][0].sparkSession, root, schemas, fmt)
    with ThreadPoolExecutor(max_workers=min(len(writes), 8)) as pool:
        for done in [pool.submit(change.write, df, layer, name, schemas[layer, name]) for df, layer, name in writes]:
            done.result()
    change.commit()


def row_counts(spark: SparkSession, root: str, tables: Iterable[tuple[str, str]], fmt: str = "parquet",
               with_layer: bool = False) -> DataFrame:
    """Row count of each stored ``(layer, name)`` table as one lazy DataFrame."""
    parts, states = [], table_states(spark, root)
    for layer, name in tables:
        counted = spark.read.format(fmt).load(part_paths(states, root, layer, name)).agg(F.count(F.lit(1)).alias("row_count"))
        cols = ([F.lit(layer).alias("layer")] if with_layer else []) + [F.lit(name).alias("table_name"), "row_count"]
        parts.append(counted.select(*cols))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
