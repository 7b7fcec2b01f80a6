"""Landing zones: where a run finds its extracts, as Parquet tables or as delimited folders."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagekit.sources.csv import csv_scan_dir, read_delimited, tsv_scan
from stagekit.sources.tables import read_extract

# Folder of each extract in a delimited landing zone, as the source system names them.
LANDING_FOLDERS = {
    "country_lines": "COUNTRY",
    "inventory_levels": "INVENTORY_LEVELS",
    "order_details": "ORDER_DETAILS",
    "order_header": "ORDER_HEADER",
    "order_method": "ORDER_METHOD",
    "product": "PRODUCT",
    "product_name_lookup": "PRODUCT_NAME_LOOKUP",
    "retailer": "Retailer",
    "returned_item": "RETURNED_ITEM",
    "return_reason": "RETURN_REASON",
    "warehouse": "WAREHOUSE",
}


class ParquetLanding:
    """One Parquet table per extract: ``<root>/<name>.parquet``."""

    def __init__(self, root: str):
        self.root = root

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return read_extract(spark, self.root, name)

    def unreadable(self, spark: SparkSession, name: str) -> None:
        """Parquet values always have their declared type."""


class CsvLanding:
    """One folder of delimited files per extract under ``root``.

    Comma-separated folders are read with a header; with a declared schema for the extract
    nothing is inferred and a header that does not match the schema's names raises an error.
    The warehouse folder is tab-separated and read as text. The country folder holds raw
    pipe-delimited lines, read one record per line into the column ``line``.
    """

    def __init__(self, root: str, schemas: Mapping[str, T.StructType | str] | None = None, folders: Mapping[str, str] | None = None):
        self.root = root.rstrip("/")
        self.schemas = dict(schemas or {})
        self.folders = dict(LANDING_FOLDERS if folders is None else folders)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        path = f"{self.root}/{self.folders.get(name, name)}"
        if name == "country_lines":
            return spark.read.text(path).withColumnRenamed("value", "line")
        if name == "warehouse":
            return tsv_scan(spark, path)
        return csv_scan_dir(spark, path, self._schema(name))

    def unreadable(self, spark: SparkSession, name: str) -> DataFrame | None:
        """Rows with values that do not fit their declared type, or None if no schema is declared."""
        schema = self._schema(name)
        if schema is None or name in ("country_lines", "warehouse"):
            return None
        return read_delimited(spark, f"{self.root}/{self.folders.get(name, name)}", schema).where(F.size("unreadable") > 0)

    def _schema(self, name: str) -> T.StructType | None:
        schema = self.schemas.get(name)
        return T._parse_datatype_string(schema) if isinstance(schema, str) else schema


def as_landing(root) -> ParquetLanding | CsvLanding:
    """A landing object for ``root``: a path means Parquet extracts, a landing object is kept."""
    return ParquetLanding(root) if isinstance(root, str) else root
