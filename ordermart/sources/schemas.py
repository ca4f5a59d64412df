"""Declared schemas for the eight marketplace exports. Exports may contain additional columns."""

from dataclasses import dataclass, field

from ordermart.column_types import INTEGER, MONEY, TEXT, TIME

ORDERS = "data_orders"
ITEMS = "data_order_items"
PAYMENTS = "data_order_payments"
REVIEWS = "data_order_reviews"
CUSTOMERS = "data_customers"
SELLERS = "data_sellers"
PRODUCTS = "data_products"
TRANSLATION = "data_product_category_name_translation"

HOLIDAYS = "holiday_calendar"
ORDER_UPDATES = "order_updates"
CSV_DROPS = "csv_drops"
ABROAD_ORDERS = "abroad_orders"
REVIEW_FOLLOWUPS = "review_followups"


@dataclass(frozen=True)
class TableSchema:
    """A table's declared column types after loading, and its categorical columns.

    The ``optional`` columns are not required to build the three layers.
    """

    columns: dict[str, str] = field(default_factory=dict)
    categorical: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    @property
    def time_columns(self) -> list[str]:
        """Names of the columns that arrive as timestamp strings."""
        return [name for name, data_type in self.columns.items() if data_type == TIME]


EXPORTS = {
    ORDERS: TableSchema(
        {
            "order_id": TEXT,
            "customer_id": TEXT,
            "order_status": TEXT,
            "order_purchase_timestamp": TIME,
            "order_approved_at": TIME,
            "order_delivered_carrier_date": TIME,
            "order_delivered_customer_date": TIME,
            "order_estimated_delivery_date": TIME,
        }
    ),
    ITEMS: TableSchema(
        {
            "order_id": TEXT,
            "order_item_id": INTEGER,
            "product_id": TEXT,
            "seller_id": TEXT,
            "shipping_limit_date": TIME,
            "price": MONEY,
            "freight_value": MONEY,
        }
    ),
    PAYMENTS: TableSchema(
        {
            "order_id": TEXT,
            "payment_sequential": INTEGER,
            "payment_type": TEXT,
            "payment_installments": INTEGER,
            "payment_value": MONEY,
        }
    ),
    REVIEWS: TableSchema(
        {
            "review_id": TEXT,
            "order_id": TEXT,
            "review_score": INTEGER,
            "review_comment_title": TEXT,
            "review_comment_message": TEXT,
            "review_creation_date": TIME,
            "review_answer_timestamp": TIME,
        },
        optional=("review_id",),
    ),
    CUSTOMERS: TableSchema(
        {
            "customer_id": TEXT,
            "customer_unique_id": TEXT,
            "customer_zip_code_prefix": INTEGER,
            "customer_city": TEXT,
            "customer_state": TEXT,
        },
        optional=("customer_zip_code_prefix", "customer_state"),
    ),
    SELLERS: TableSchema(
        {
            "seller_id": TEXT,
            "seller_zip_code_prefix": INTEGER,
            "seller_city": TEXT,
            "seller_state": TEXT,
        },
        optional=("seller_zip_code_prefix", "seller_state"),
    ),
    PRODUCTS: TableSchema(
        {
            "product_id": TEXT,
            "product_category_name": TEXT,
            "product_photos_qty": INTEGER,
            "product_weight_g": INTEGER,
            "product_length_cm": INTEGER,
            "product_height_cm": INTEGER,
            "product_width_cm": INTEGER,
        },
        categorical=("product_category_name",),
        optional=(
            "product_photos_qty",
            "product_weight_g",
            "product_length_cm",
            "product_height_cm",
            "product_width_cm",
        ),
    ),
    TRANSLATION: TableSchema(
        {"product_category_name": TEXT, "product_category_name_english": TEXT},
        categorical=("product_category_name", "product_category_name_english"),
    ),
}


def schema_of(table: str) -> TableSchema:
    """Return the declared schema of an export, or an empty schema for any other table."""
    return EXPORTS.get(table, TableSchema())
