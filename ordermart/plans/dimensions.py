"""The product, seller and customer dimensions, and facts enriched with them."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators.categories import build_category_dictionary, encode_categories
from ordermart.operators.columns import money_as_double, rename_columns, select_columns
from ordermart.operators.joins import lookup_join
from ordermart.plans.silver import silver_tables
from ordermart.sources import schemas
from ordermart.sources.dataset import Dataset

# Gold column names for the original-language and English categories.
CATEGORY_COLUMN_RENAMES = {
    "product_category_name": "original_category_name",
    "product_category_name_english": "english_category_name",
}

PARCEL_MEASURES = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)


def product_dimension(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Return every product with its category in both languages; English is null if untranslated."""
    translated = lookup_join(
        select_columns(products, ["product_id", "product_category_name"]),
        select_columns(translation, CATEGORY_COLUMN_RENAMES),
        "product_category_name",
    )
    return rename_columns(translated, CATEGORY_COLUMN_RENAMES)


def translate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return original and English category names for all products, including unsold ones."""
    data = Dataset(spark, data_dir)
    return product_dimension(data.products, data.translation)


def product_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension with label-encoded category names for modelling.

    Names used by products are numbered from 0 in code point order. Nulls are not encoded.
    """
    products = translate_categories(spark, data_dir)
    columns = list(CATEGORY_COLUMN_RENAMES.values())
    return encode_categories(
        products, columns, build_category_dictionary(products, columns)
    )


def product_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product attributes with gold column names, for models that need extra features."""
    return rename_columns(Dataset(spark, data_dir).products, CATEGORY_COLUMN_RENAMES)


def parcel_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weight and size of every product, the only attributes a carrier needs."""
    return select_columns(
        Dataset(spark, data_dir).products, ["product_id", *PARCEL_MEASURES]
    )


def enrich_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich items with the seller's location, which is null for unmatched sellers."""
    silver = silver_tables(Dataset(spark, data_dir), schemas.ITEMS, schemas.SELLERS)
    return money_as_double(
        lookup_join(silver[schemas.ITEMS], silver[schemas.SELLERS], "seller_id")
    )


def enrich_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich orders with the customer's identity and location, null for unmatched customers."""
    silver = silver_tables(Dataset(spark, data_dir), schemas.ORDERS, schemas.CUSTOMERS)
    return lookup_join(silver[schemas.ORDERS], silver[schemas.CUSTOMERS], "customer_id")


def enrich_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich items with both category names. As in gold, drop items with no matching product."""
    data = Dataset(spark, data_dir)
    items = silver_tables(data, schemas.ITEMS)[schemas.ITEMS]
    products = product_dimension(data.products, data.translation)
    return money_as_double(lookup_join(items, products, "product_id", "inner"))
