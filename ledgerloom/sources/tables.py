"""Reading landed tables with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom import schemas


class SchemaMismatch(ValueError):
    """A landed table lacks a declared column or carries it with another type."""


def conform(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Select the declared columns in order, casting compatible types.

    A missing declared column rejects the input, so a run never writes a result
    built from a partial feed.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"{name}: missing declared columns {missing}")
    cols = []
    for field in schema.fields:
        col = F.col(field.name)
        if present[field.name] != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Scan ``{data_dir}/{name}.parquet`` and conform it to its declared schema."""
    schema = schema or schemas.FEEDS.get(name)
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return conform(df, schema, name) if schema is not None else df


class Feeds:
    """Lazy access to the landed tables of one data folder.

    Each property is read once per instance and reused, so a job that posts
    several legs from a feed scans it once.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def replaced(self, **tables: DataFrame) -> Feeds:
        """The same feeds with the given tables in place of the landed ones."""
        other = Feeds(self.spark, self.data_dir)
        vars(other).update(tables)
        return other

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @cached_property
    def chart(self) -> DataFrame:
        """The chart of accounts."""
        return self.accounts

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def cost_history(self) -> DataFrame:
        return self.table("cost_history")

    @cached_property
    def settlement_lines(self) -> DataFrame:
        return self.table("settlement_lines")

    @cached_property
    def bank_lines(self) -> DataFrame:
        return self.table("bank_lines")

    @cached_property
    def card_lines(self) -> DataFrame:
        return self.table("card_lines")

    @cached_property
    def agency_lines(self) -> DataFrame:
        return self.table("agency_lines")

    @cached_property
    def transfers(self) -> DataFrame:
        return self.table("transfers")

    @cached_property
    def manual_entries(self) -> DataFrame:
        return self.table("manual_entries")

    @cached_property
    def traffic(self) -> DataFrame:
        return self.table("traffic")

    @cached_property
    def ads(self) -> DataFrame:
        return self.table("ads")

    @cached_property
    def inventory_events(self) -> DataFrame:
        return self.table("inventory_events")

    @cached_property
    def purchase_order_lines(self) -> DataFrame:
        return self.table("purchase_order_lines")

    @cached_property
    def inventory_sheets(self) -> DataFrame:
        return self.table("inventory_sheets")

    @cached_property
    def other_entries(self) -> DataFrame:
        return self.table("other_entries")

    @cached_property
    def landed_rows(self) -> DataFrame:
        return self.table("landed_rows")

    def entries_of(self, feed: str) -> DataFrame:
        """The entries of one of the smaller feeds."""
        return self.other_entries.filter(F.col("feed") == feed)

    def rows_of(self, file_kind: str) -> DataFrame:
        """The landed rows of one kind of file."""
        return self.landed_rows.filter(F.col("file_kind") == file_kind)
