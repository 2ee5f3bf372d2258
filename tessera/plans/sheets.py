"""The spreadsheet flow: CSV load, point updates, incremental merge, versions.

Versions are stored as changes rather than copies: version 0 is the base load,
version k (1..U) is the k-th point update in issue order, and version U + 1 is
the merge of the incremental sheet. Any session that knows the folder can
rebuild any version with one join: each row's ``Units_Sold`` is the value of the
last update up to that version naming its ``Cust_ID``, which is what applying
the updates one by one gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tessera.functions.headers import clean_headers
from tessera.operators.keys import assign_keys
from tessera.operators.merge import upsert, upsert_counts
from tessera.operators.versions import bag_difference, table_detail
from tessera.session import configure, new_run_folder
from tessera.sources.csv import header_names, read_csv, split_csv_line, stage_lines
from tessera.sources.landed import read_source
from tessera.sources.tables import Warehouse

# Column types of the sheet after header cleaning.
SHEET_TYPES = {
    "Cust_ID": T.StringType(),
    "Cust_Name": T.StringType(),
    "Units_Sold": T.IntegerType(),
    "Unit_Price": T.DoubleType(),
    "Disc_A_B": T.StringType(),
    "Buyers_Tier1": T.IntegerType(),
    "Order_Date": T.DateType(),
    "Region_Zone": T.StringType(),
}
KEY = "Cust_ID"


def header_fields(lines: DataFrame) -> DataFrame:
    """Header fields of every sheet: sheet, position, raw and cleaned name.

    Only the header line of each sheet reaches the driver. Raises
    ``ValueError`` when two fields of one sheet clean to the same name.
    """
    spark = lines.sparkSession
    heads = lines.groupBy("sheet").agg(F.min_by("line", "line_id").alias("line")).collect()
    rows = []
    for h in sorted(heads, key=lambda r: r["sheet"]):
        raw = split_csv_line(h["line"])
        for pos, (r, c) in enumerate(zip(raw, clean_headers(raw)), start=1):
            rows.append((h["sheet"], pos, r, c))
    schema = "sheet string, position int, raw_name string, clean_name string"
    return spark.createDataFrame(rows, schema)


def sheet_schema(raw_header: list[str]) -> T.StructType:
    """Typed schema from a raw header; unknown columns read as strings."""
    return T.StructType([T.StructField(n, SHEET_TYPES.get(n, T.StringType())) for n in clean_headers(raw_header)])


def load_sheet(lines: DataFrame, sheet: str, folder: str) -> DataFrame:
    """Stage one sheet's lines as CSV files and read them typed, with cleaned headers."""
    spark = lines.sparkSession
    stage_lines(lines.where(F.col("sheet") == sheet).select("line_id", "line"), folder)
    return read_csv(spark, folder, sheet_schema(header_names(spark, folder)))


def numbered_updates(updates: DataFrame) -> DataFrame:
    """Point updates with their version 1..U in issue order."""
    return assign_keys(updates, ["issued_at", "update_id"], "version")


def apply_updates(base: DataFrame, updates: DataFrame, version: int) -> DataFrame:
    """The table after the updates numbered up to ``version``."""
    last = (
        updates.where(F.col("version") <= F.lit(version))
        .groupBy(F.col("cust_id").alias("_named"))
        .agg(F.max_by("units_sold", "version").alias("_units"))
    )
    joined = base.join(last, base[KEY] == last["_named"], "left")
    units = F.when(F.col("_named").isNotNull(), F.col("_units").cast("int")).otherwise(F.col("Units_Sold"))
    return joined.withColumn("Units_Sold", units).select(*base.columns)


class SheetTable:
    """The stored sheet: its base rows, its changes and the incremental sheet, read from their folder alone.

    ``sheet.changes`` holds one row for each version: version, operation,
    changed_at, and for a point update cust_id and units_sold.
    """

    def __init__(self, wh: Warehouse):
        self.base, self.incremental, self.changes = (wh.read(f"sheet.{name}") for name in ("base", "incremental", "changes"))
        self.updates = self.changes.where("operation = 'UPDATE'")
        self.last_version = self.changes.agg(F.max("version")).first()[0]
        self.last_update = self.last_version - 1

    @classmethod
    def store(cls, wh: Warehouse, lines: DataFrame, updates: DataFrame) -> "SheetTable":
        """Load both sheets of ``lines`` and number the updates; everything later versions need is written to ``wh``."""
        header_fields(lines)
        for sheet in ("base", "incremental"):
            wh.write(load_sheet(lines, sheet, f"{wh.root}/staged/{sheet}"), f"sheet.{sheet}")
        issued = wh.write(numbered_updates(updates), "sheet.updates")
        count = issued.agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]
        ends = wh.spark.createDataFrame([(0, "WRITE"), (count + 1, "MERGE")], "version long, operation string").select(
            "*", F.current_timestamp().alias("changed_at"), F.lit(None).cast("string").alias("cust_id"), F.lit(None).cast("int").alias("units_sold"))
        wh.write(ends.union(issued.select("version", F.lit("UPDATE"), F.col("issued_at").cast("timestamp"), "cust_id", "units_sold")), "sheet.changes")
        return cls(wh)

    def as_of(self, version: int) -> DataFrame:
        """Rows of the table at ``version``."""
        if version < 0 or version > self.last_version:
            raise ValueError(f"versions run from 0 to {self.last_version}")
        if version == 0:
            return self.base
        state = apply_updates(self.base, self.updates, min(version, self.last_update))
        if version <= self.last_update:
            return state
        return upsert(state, self.incremental, [KEY])

    def history(self) -> DataFrame:
        """One row per version: operation, rows inserted and updated, time."""
        held = self.base.where(F.col(KEY).isNotNull()).groupBy(F.col(KEY).alias("_named")).agg(F.count(F.lit(1)).alias("_held"))
        updates = self.updates.join(held, self.updates["cust_id"] == held["_named"], "left").select(
            F.col("version").cast("long"), F.lit("UPDATE").alias("operation"), F.lit(0).cast("long").alias("rows_inserted"),
            F.coalesce(F.col("_held"), F.lit(0)).cast("long").alias("rows_updated"), "changed_at",
        )
        replaced, inserted = upsert_counts(self.base, self.incremental, [KEY])
        first = F.col("version") == 0
        ends = self.changes.where("operation <> 'UPDATE'").select(
            "version", "operation", F.when(first, F.lit(self.base.count())).otherwise(F.lit(inserted)).cast("long").alias("rows_inserted"),
            F.when(first, F.lit(0)).otherwise(F.lit(replaced)).cast("long").alias("rows_updated"), "changed_at")
        return ends.unionByName(updates)


def _sheet_run(spark: SparkSession, source_dir: str, label: str):
    configure(spark)
    wh = Warehouse.fresh(spark, label)
    return wh, SheetTable.store(wh, read_source(spark, source_dir, "sheet_lines"), read_source(spark, source_dir, "sheet_updates"))


def sheet_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned header names of both sheets."""
    configure(spark)
    return header_fields(read_source(spark, source_dir, "sheet_lines"))


def sheet_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """The base sheet as version 0."""
    return _sheet_run(spark, source_dir, "sheet-base")[1].as_of(0)


def sheet_updated(spark: SparkSession, source_dir: str) -> DataFrame:
    """The base sheet after every point update."""
    table = _sheet_run(spark, source_dir, "sheet-updated")[1]
    return table.as_of(table.last_update)


def sheet_final(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base sheet, point updates, then the incremental sheet merged on Cust_ID; written."""
    wh, table = _sheet_run(spark, source_dir, "sheet-final")
    wh.write(table.history(), "sheet.history")
    return wh.write(table.as_of(table.last_version), "sheet.table")


def sheet_version(spark: SparkSession, source_dir: str, version: int = 1) -> DataFrame:
    """The sheet table as it stood at ``version``."""
    return _sheet_run(spark, source_dir, "sheet-version")[1].as_of(version)


def sheet_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of the sheet table with its operation and counts."""
    return _sheet_run(spark, source_dir, "sheet-history")[1].history()


def sheet_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files, bytes and rows of the written final sheet table."""
    return table_detail(sheet_final(spark, source_dir))


def sheet_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """The spreadsheet flow end to end: base load, updates, merge, history; returns the final table.

    ``SheetTable`` can reopen the warehouse afterwards and rebuild any version.
    """
    return run_sheet_flow(Warehouse.fresh(configure(spark), "sheet-flow"), source_dir)


def run_sheet_flow(wh: Warehouse, source_dir: str) -> DataFrame:
    """The flow in a given warehouse."""
    table = SheetTable.store(wh, read_source(wh.spark, source_dir, "sheet_lines"), read_source(wh.spark, source_dir, "sheet_updates"))
    wh.write(table.history(), "sheet.history")
    return wh.write(table.as_of(table.last_version), "sheet.table")


def sheet_changes(spark: SparkSession, source_dir: str, older: int = 1, newer: int | None = None) -> DataFrame:
    """Rows that differ between two versions (the last by default) of the sheet stored by an earlier run, read by a new session."""
    folder = new_run_folder(configure(spark), "sheet-diff")
    run_sheet_flow(Warehouse(spark, folder), source_dir)
    table = SheetTable(Warehouse(configure(spark.newSession()), folder))
    return bag_difference(table.as_of(older), table.as_of(table.last_version if newer is None else newer))


def sheet_inferred(spark: SparkSession, source_dir: str) -> DataFrame:
    """The base sheet read with a header and inferred column types."""
    configure(spark)
    wh = Warehouse.fresh(spark, "sheet-inferred")
    lines = read_source(spark, source_dir, "sheet_lines").where(F.col("sheet") == "base").select("line_id", "line")
    folder = f"{wh.root}/staged/base"
    stage_lines(lines, folder)
    df = read_csv(spark, folder)
    return df.toDF(*clean_headers(header_names(spark, folder)))
