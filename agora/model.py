"""Data model: table schemas, keys and the lazily loaded table set."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from agora.sources.commits import committed_versions
from agora.sources.storage import data_path, published_versions

_S = T.StringType()
_I = T.IntegerType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(12, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "order_headers": _schema(
        ("order_id", _S),
        ("customer_id", _S),
        ("order_status", _S),
        ("order_purchase_timestamp", _TS),
        ("order_approved_at", _TS),
        ("order_delivered_carrier_date", _TS),
        ("order_delivered_customer_date", _TS),
        ("order_estimated_delivery_date", _TS),
    ),
    "order_items": _schema(
        ("order_id", _S),
        ("order_item_id", _I),
        ("product_id", _S),
        ("seller_id", _S),
        ("shipping_limit_date", _TS),
        ("price", _MONEY),
        ("freight_value", _MONEY),
    ),
    "order_payments": _schema(
        ("order_id", _S),
        ("payment_sequential", _I),
        ("payment_type", _S),
        ("payment_installments", _I),
        ("payment_value", _MONEY),
    ),
    "customers": _schema(
        ("customer_id", _S),
        ("customer_unique_id", _S),
        ("customer_zip_code_prefix", _I),
        ("customer_city", _S),
        ("customer_state", _S),
    ),
    "sellers": _schema(
        ("seller_id", _S),
        ("seller_zip_code_prefix", _I),
        ("seller_city", _S),
        ("seller_state", _S),
    ),
    "products": _schema(
        ("product_id", _S),
        ("product_category_name", _S),
        ("product_name_lenght", _I),
        ("product_description_lenght", _I),
        ("product_photos_qty", _I),
        ("product_weight_g", _I),
        ("product_length_cm", _I),
        ("product_height_cm", _I),
        ("product_width_cm", _I),
    ),
    "category_translation": _schema(
        ("product_category_name", _S),
        ("product_category_name_english", _S),
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", _I),
        ("geolocation_lat", _D),
        ("geolocation_lng", _D),
        ("geolocation_city", _S),
        ("geolocation_state", _S),
    ),
    "order_reviews": _schema(
        ("review_id", _S),
        ("order_id", _S),
        ("review_score", _I),
        ("review_comment_title", _S),
        ("review_comment_message", _S),
        ("review_creation_date", _TS),
        ("review_answer_timestamp", _TS),
    ),
}

# The tables that are loaded, checked and published together; reviews arrive on their own.
TABLE_NAMES: tuple[str, ...] = tuple(name for name in SCHEMAS if name != "order_reviews")

# Primary keys of the keyed tables; geolocation has none.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "order_headers": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "customers": ("customer_id",),
    "sellers": ("seller_id",),
    "products": ("product_id",),
    "category_translation": ("product_category_name",),
}


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    parent_column: str


# Foreign keys; a null child value is valid.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("order_headers", "customer_id", "customers", "customer_id"),
    ForeignKey("order_items", "order_id", "order_headers", "order_id"),
    ForeignKey("order_items", "product_id", "products", "product_id"),
    ForeignKey("order_items", "seller_id", "sellers", "seller_id"),
    ForeignKey("order_payments", "order_id", "order_headers", "order_id"),
)

# Load order: parents before children.
LOAD_ORDER: tuple[str, ...] = (
    "customers",
    "sellers",
    "geolocation",
    "products",
    "category_translation",
    "order_headers",
    "order_items",
    "order_payments",
)


# Tables that grow by batches of new orders.
APPENDED: tuple[str, ...] = ("order_headers", "order_items", "order_payments")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with its fixed schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class Tables:
    """The marketplace tables as DataFrames.

    Build it from a folder of Parquet tables with :meth:`parquet`, or from
    DataFrames directly.  Tables are read only when first used, so a report
    that touches two tables scans two.
    """

    spark: SparkSession
    loader: object = None
    frames: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def parquet(cls, spark: SparkSession, folder: str) -> Tables:
        return cls(spark, loader=lambda name: read_table(spark, folder, name))

    @classmethod
    def folder(cls, spark: SparkSession, root: str) -> Tables:
        """Tables stored as Parquet folders ``{root}/{name}`` (the layout the jobs write).

        Orders, lines and payments include the batches appended under ``{root}/appended``.
        """
        appended = f"{root.rstrip('/')}/appended"
        # Batches of stores written before there was a commit log are published instead.
        batches = [*published_versions(spark, appended), *committed_versions(spark, appended)]

        def load(name: str) -> DataFrame:
            more = [f"{data_path(appended, v)}/{name}" for v in batches] if name in APPENDED else []
            return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}", *more)

        return cls(spark, loader=load)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> Tables:
        return cls(spark, frames=dict(frames))

    def table(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(f"unknown table {name!r}")
        if name not in self.frames:
            if self.loader is None:
                raise KeyError(f"table {name!r} was not given")
            self.frames[name] = self.loader(name)
        return self.frames[name]

    def replace(self, **frames: DataFrame) -> Tables:
        """A copy of this set with some tables swapped for other DataFrames."""
        out = Tables(self.spark, loader=self.loader, frames=dict(self.frames))
        out.frames.update(frames)
        return out

    @property
    def orders(self) -> DataFrame:
        return self.table("order_headers")

    @property
    def items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def payments(self) -> DataFrame:
        return self.table("order_payments")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def translation(self) -> DataFrame:
        return self.table("category_translation")

    @property
    def geolocation(self) -> DataFrame:
        return self.table("geolocation")

    @property
    def reviews(self) -> DataFrame:
        return self.table("order_reviews")
