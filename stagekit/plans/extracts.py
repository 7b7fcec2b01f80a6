"""Access to the landing extracts of one run, and the column sets of the sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagekit.sources.landing import as_landing

# The four order-line measures that must be present and above zero.
MEASURES = ("quantity", "unit_cost", "unit_price", "unit_sale_price")

# The ten order-line columns published by the order-details job, in output order.
DETAIL_OUTPUT_COLUMNS = (
    "order_detail_code",
    "order_number",
    "ship_date",
    "product_number",
    "promotion_code",
    "quantity",
    "unit_cost",
    "unit_price",
    "unit_sale_price",
    "modifydate",
)


class Extracts:
    """Lazily opened landing extracts of one run; each table is opened once per instance.

    ``root`` is a folder of Parquet extracts or a landing object such as
    :class:`~stagekit.sources.landing.CsvLanding`.
    """

    def __init__(self, spark: SparkSession, root):
        self.spark = spark
        self.root = root
        self.landing = as_landing(root)
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.landing.read(self.spark, name)
        return self._frames[name]

    def with_table(self, name: str, rows: DataFrame) -> Extracts:
        """These extracts with ``rows`` in place of the table ``name``."""
        other = Extracts(self.spark, self.root)
        other._frames = self._frames | {name: rows}
        return other

# Columns of the eleven landing extracts, in their landed order.
EXTRACT_COLUMNS = {
    "country_lines": ("line",),
    "order_method": ("order_method_code", "order_method_en"),
    "return_reason": ("return_reason_code", "reason_description_en"),
    "warehouse": ("branch_code", "address1", "address2", "city", "prov_state", "postal_zone", "country_code", "warehouse_branch_code"),
    "retailer": ("retailer_code", "retailer_name", "retailer_type", "country_code", "active"),
    "product": (
        "product_number", "base_product_number", "introduction_date", "discontinued_date", "product_type_code",
        "product_color_code", "product_brand_code", "production_cost", "gross_margin", "product_image",
    ),
    "product_name_lookup": ("product_number", "product_language", "product_name", "product_description"),
    "order_header": ("order_number", "retailer_name", "retailer_site_code", "sales_staff_code", "order_date", "order_method_code"),
    "order_details": (
        "order_detail_code", "order_number", "ship_date", "product_number", "promotion_code", "quantity",
        "unit_cost", "unit_price", "unit_sale_price", "modifydate", "line_comment",
    ),
    "returned_item": ("return_code", "return_date", "order_detail_code", "return_reason_code", "return_quantity"),
    "inventory_levels": (
        "inventory_year", "inventory_month", "warehouse_branch_code", "product_number", "opening_inventory",
        "quantity_shipped", "additions", "unit_cost", "closing_inventory", "average_unit_cost",
    ),
}

# Declared types of the eleven extracts, for landing zones that hold delimited text.
EXTRACT_SCHEMAS = {
    "order_method": "order_method_code int, order_method_en string",
    "return_reason": "return_reason_code int, reason_description_en string",
    "retailer": "retailer_code bigint, retailer_name string, retailer_type string, country_code string, active boolean",
    "product": (
        "product_number bigint, base_product_number bigint, introduction_date date, discontinued_date date, "
        "product_type_code int, product_color_code int, product_brand_code int, production_cost double, "
        "gross_margin double, product_image string"
    ),
    "product_name_lookup": "product_number bigint, product_language string, product_name string, product_description string",
    "order_header": (
        "order_number bigint, retailer_name string, retailer_site_code int, sales_staff_code int, "
        "order_date date, order_method_code int"
    ),
    "order_details": (
        "order_detail_code bigint, order_number bigint, ship_date date, product_number bigint, promotion_code int, "
        "quantity int, unit_cost double, unit_price double, unit_sale_price double, modifydate timestamp_ntz, "
        "line_comment string"
    ),
    "returned_item": (
        "return_code bigint, return_date timestamp_ntz, order_detail_code bigint, return_reason_code int, return_quantity int"
    ),
    "inventory_levels": (
        "inventory_year int, inventory_month int, warehouse_branch_code int, product_number bigint, "
        "opening_inventory int, quantity_shipped int, additions int, unit_cost double, closing_inventory int, "
        "average_unit_cost double"
    ),
}
