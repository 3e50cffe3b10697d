"""The price store: the basket definition, the products and the monthly inflation rates."""

from pyspark.sql import DataFrame, SparkSession

from larder.defaults import standard_basket
from larder.session import apply_defaults, run_concurrently
from larder.sources import schemas
from larder.sources.dataset import Dataset
from larder.sources.table import NumberedTable, Table
from larder.toolkit import scratch


class PriceStore:
    """The ``categories``, ``products`` and ``rates`` tables under one location.

    ``rejected_files`` tracks the feed files that the product load has rejected.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = apply_defaults(spark)
        self.location = str(location).rstrip("/")
        self.categories = Table(
            spark, f"{self.location}/categories", schemas.CATEGORIES
        )
        self.products = NumberedTable(
            spark,
            f"{self.location}/products",
            schemas.PRODUCTS,
            "shop_id",
            "product_id",
        )
        self.rates = NumberedTable(
            spark, f"{self.location}/rates", schemas.RATES, "series_id", "rate_id"
        )
        self.rejected_files = Table(
            spark, f"{self.location}/rejected_files", "file_id bigint, body_hash bigint"
        )


def create_store(
    spark: SparkSession,
    location: str,
    categories: DataFrame | None = None,
    products: DataFrame | None = None,
    rates: DataFrame | None = None,
) -> PriceStore:
    """Open the store, creating any missing tables. Existing rows are always preserved.

    The basket definition (the standard basket by default) is seeded only if its table is empty; it
    is never merged. ``products`` and ``rates`` migrate data from a legacy system, and only populate
    tables that do not exist yet.
    """
    store = PriceStore(spark, location)
    run_concurrently(
        spark,
        lambda: _seed_categories(store.categories, categories),
        lambda: store.products.create(products),
        lambda: store.rates.create(rates),
    )
    return store


def create_temp_store(
    dataset: Dataset, products: DataFrame | None = None, rates: DataFrame | None = None
) -> PriceStore:
    """Create a temporary store with the dataset's basket definition and optional initial rows."""
    location = scratch.new_temp_path(dataset.spark, "store")
    return create_store(
        dataset.spark, location, dataset.table("basket_categories"), products, rates
    )


def _seed_categories(table: Table, categories: DataFrame | None) -> None:
    if table.read().isEmpty():
        table.replace(
            standard_basket(table.spark) if categories is None else categories
        )
