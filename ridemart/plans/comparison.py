"""Looking at stored warehouses from outside: what changed between two of them, and whether one's keys hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ridemart.model import LAYERS, SCHEMAS
from ridemart.sources.tables import scan_tables

#: The key column of each gold table.
OWN_KEYS = {
    "fact_trips": "trip_id", "fact_payments": "payment_id", "dim_riders": "rider_id", "dim_stations": "station_id",
    "dim_bikes": "bike_id", "dim_dates": "date_id", "dim_times": "time_id",
}
#: The dimension that each reference of a fact points to.
REFERENCES = {
    ("fact_trips", "rider_id"): "dim_riders", ("fact_trips", "bike_id"): "dim_bikes",
    ("fact_trips", "start_station_id"): "dim_stations", ("fact_trips", "end_station_id"): "dim_stations",
    ("fact_trips", "started_date_id"): "dim_dates", ("fact_trips", "ended_date_id"): "dim_dates",
    ("fact_trips", "started_time_id"): "dim_times", ("fact_trips", "ended_time_id"): "dim_times",
    ("fact_payments", "rider_id"): "dim_riders", ("fact_payments", "date_id"): "dim_dates",
}


def total(amount: Column) -> Column:
    """A sum that is zero where there is nothing to add."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast("long")


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row ``(old_rows, new_rows, removed_rows, added_rows)`` for two versions of a table.

    Rows are equal if all columns are, NULL to NULL. Each row counts as often as
    it stands in one version more than in the other. Rows are shuffled as
    digests of 128 bits, which a billion different rows share with a chance
    below one in 10^20.
    """
    parts = [part for name in old.columns for part in (F.col(name), F.col(name).isNull())]  # a NULL alone leaves a hash as it is
    digest = [F.xxhash64(*parts).alias("__first"), F.xxhash64(F.lit(1), *parts).alias("__second")]
    both = old.select(*digest, F.lit(-1).alias("__change")).union(new.select(*digest, F.lit(1).alias("__change")))
    counted = both.groupBy("__first", "__second").agg(F.count_if(F.col("__change") < 0).alias("__old"), F.count_if(F.col("__change") > 0).alias("__new"))
    more = F.col("__new") - F.col("__old")
    return counted.agg(total(F.col("__old")).alias("old_rows"), total(F.col("__new")).alias("new_rows"),
                       total(F.greatest(-more, F.lit(0))).alias("removed_rows"), total(F.greatest(more, F.lit(0))).alias("added_rows"))


def compare_warehouses(spark: SparkSession, old_root: str, new_root: str, fmt: str = "parquet") -> DataFrame:
    """``(layer, table_name, old_rows, new_rows, removed_rows, added_rows)`` for each of the fifteen tables."""
    compared = []
    for layer in LAYERS:
        old, new = (scan_tables(spark, root, layer, SCHEMAS[layer], fmt) for root in (old_root, new_root))
        compared += [changed_rows(old[name], new[name]).select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "*") for name in SCHEMAS[layer]]
    return reduce(DataFrame.unionByName, compared)


def audit_keys(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """``(table_name, column_name, null_rows, repeated_rows, unmatched_rows)`` for every key and reference of the stored star.

    Each table is reduced to its distinct values with their counts, so very
    frequent riders or stations are one row each when they are looked up. Own
    keys, nearly as many as rows, are summed before that, and only dimensions
    are read again for the values that references may have.
    """
    tables = scan_tables(spark, root, "gold", OWN_KEYS, fmt)
    columns = {name: [key, *(column for table, column in REFERENCES if table == name)] for name, key in OWN_KEYS.items()}
    counted = []
    for name, own in columns.items():
        values = F.inline(F.array(*[F.struct(F.lit(column).alias("column_name"), F.col(column).cast("string").alias("value")) for column in own]))
        counted.append(tables[name].select(F.lit(name).alias("table_name"), values)
                       .groupBy("table_name", "column_name", "value").agg(F.count("*").alias("rows")))
    expected = spark.createDataFrame([(table, column, REFERENCES.get((table, column))) for table, own in columns.items() for column in own],
                                     "table_name string, column_name string, dimension string")
    is_key = F.col("dimension").isNull()
    reference = F.when(~is_key, F.col("value")).alias("reference")
    values = reduce(DataFrame.unionByName, counted).join(F.broadcast(expected), ["table_name", "column_name"])
    summed = values.groupBy("table_name", "column_name", "dimension", reference).agg(
        total(F.when(F.col("value").isNull(), F.col("rows"))).alias("null_rows"),
        total(F.when(F.col("value").isNotNull(), F.col("rows"))).alias("filled_rows"),
        total(F.when(F.col("value").isNotNull() & (F.col("rows") > 1), F.col("rows"))).alias("repeated"))
    keys = reduce(DataFrame.unionByName, [tables[name].select(F.lit(name).alias("dimension"), F.col(OWN_KEYS[name]).cast("string").alias("reference")).distinct()
                                          for name in dict.fromkeys(REFERENCES.values())])
    looked_up = summed.join(keys.withColumn("known", F.lit(True)), ["dimension", "reference"], "left")
    sums = looked_up.groupBy("table_name", "column_name").agg(
        total(F.col("null_rows")).alias("null_rows"), total(F.col("repeated")).alias("repeated"),
        total(F.when(F.col("known").isNull(), F.col("filled_rows"))).alias("unmatched"))

    def filled(name: str) -> Column:
        return F.coalesce(name, F.lit(0).cast("long"))

    return expected.join(sums, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", filled("null_rows").alias("null_rows"), F.when(is_key, filled("repeated")).alias("repeated_rows"),
        F.when(~is_key, filled("unmatched")).alias("unmatched_rows"))
