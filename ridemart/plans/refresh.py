"""Warehouse refreshes: raw feeds to bronze, bronze to silver, silver to gold.

Every table is fully replaced, after a schema check, under a warehouse
root; independent tables of one layer are written by concurrent jobs. Gold
dimensions are written first and read back; the facts are then built
against the stored dimensions, so every fact key refers to a stored
dimension id of the same run and no dimension is recomputed per fact. A rerun
over the same input gives identical tables. New tables of a layer are seen
once all of them are written, so a stopped run leaves every table whole, as it
was or as it should be; it is rerun from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridemart.model import DIMENSIONS, FEEDS, GOLD_TABLES, LAYERS, SCHEMAS
from ridemart.operators import conform, dimensional
from ridemart.plans.ingest import REJECTED, REJECTS, feed_records, rejected_archives, stage_archive_records
from ridemart.plans.star import Feeds, Star, facts, materialized_dimensions
from ridemart.sources.tables import empty_table, overwrite_all, row_counts, scan_tables, table_overwrite


def warehouse_reset(spark: SparkSession, root: str, fmt: str = "parquet") -> None:
    """Create or empty all fifteen tables with their declared schemas."""
    writes = [(empty_table(spark, SCHEMAS[layer][name]), layer, name) for layer in LAYERS for name in SCHEMAS[layer]]
    overwrite_all(writes, root, fmt)


def bronze_load(raw: Feeds, root: str, fmt: str = "parquet") -> DataFrame:
    """Store the four feeds unchanged as text; returns ``(table_name, row_count)``."""
    overwrite_all([(df, "bronze", name) for name, df in raw.items()], root, fmt)
    return row_counts(raw.trips.sparkSession, root, [("bronze", n) for n in FEEDS], fmt)


def read_layer(spark: SparkSession, root: str, layer: str, fmt: str = "parquet") -> Feeds:
    """The four stored feed tables of the bronze or silver layer."""
    return Feeds(**scan_tables(spark, root, layer, FEEDS, fmt))


def silver_refresh(bronze: Feeds, root: str, fmt: str = "parquet") -> DataFrame:
    """Type the four bronze tables and store them; returns ``(table_name, row_count)``."""
    overwrite_all([(conform.SILVER_TYPERS[name](df), "silver", name) for name, df in bronze.items()], root, fmt)
    return row_counts(bronze.trips.sparkSession, root, [("silver", n) for n in FEEDS], fmt)


def gold_refresh(silver: Feeds, root: str, fmt: str = "parquet") -> DataFrame:
    """Build and store the star; dimensions first, facts against the stored dimensions."""
    spark = silver.trips.sparkSession
    dims, sizes = materialized_dimensions(silver)
    writes = [(df, "gold", name) for name, df in dims.items()]
    writes += [(dimensional.dim_riders(silver.riders), "gold", "dim_riders"),
               (dimensional.dim_stations(silver.stations), "gold", "dim_stations")]
    overwrite_all(writes, root, fmt)
    stored = scan_tables(spark, root, "gold", dims, fmt)
    overwrite_all([(df, "gold", name) for name, df in facts(silver, stored, sizes).items()], root, fmt)
    return row_counts(spark, root, [("gold", n) for n in GOLD_TABLES], fmt)


def load_star(spark: SparkSession, root: str, fmt: str = "parquet") -> Star:
    """The stored gold tables, with the row counts of the numbered dimensions."""
    tables = scan_tables(spark, root, "gold", GOLD_TABLES, fmt)
    rows = {name: tables[name].count() for name in ("dim_bikes", "dim_dates", "dim_times")}
    return Star(tables=tables, dim_rows=rows)


def all_row_counts(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """``(layer, table_name, row_count)`` of all fifteen stored tables."""
    tables = [("bronze", n) for n in FEEDS] + [("silver", n) for n in FEEDS] + [("gold", n) for n in GOLD_TABLES]
    return row_counts(spark, root, tables, fmt, with_layer=True)


def warehouse_refresh(raw: Feeds, root: str, fmt: str = "parquet") -> DataFrame:
    """Bronze, silver and gold in order; returns ``(layer, table_name, row_count)``."""
    spark = raw.trips.sparkSession
    bronze_load(raw, root, fmt)
    silver_refresh(read_layer(spark, root, "bronze", fmt), root, fmt)
    gold_refresh(read_layer(spark, root, "silver", fmt), root, fmt)
    return all_row_counts(spark, root, fmt)


def archive_warehouse_refresh(raw: Feeds, archives: DataFrame, root: str, fmt: str = "parquet") -> DataFrame:
    """A warehouse refresh over the feeds and the records of every uploaded archive that can be read to its end.

    Archives that cannot are listed in ``rejects/archives``. A rerun replaces
    all tables with the same rows.
    """
    staged = stage_archive_records(archives, root)
    table_overwrite(rejected_archives(staged), root, REJECTS, "archives", REJECTED, fmt)
    together = Feeds(**{name: df.unionByName(feed_records(staged, name)) for name, df in raw.items()})
    return warehouse_refresh(together, root, fmt)


__all__ = ["DIMENSIONS", "archive_warehouse_refresh", "bronze_load", "gold_refresh", "load_star", "read_layer", "silver_refresh",
           "warehouse_refresh", "warehouse_reset"]
