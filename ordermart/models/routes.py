"""Features of the shipping route from seller to customer."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUTE_COLUMNS = ("seller_state", "customer_state")
DESTINATION_COLUMNS = ("customer_state", "customer_zip_code_prefix")

_ZIP_CODES_PER_REGION = 10_000


def route_features() -> dict[str, Column]:
    """Return proxy features for shipping distance.

    The source tables have no distances, but nearby locations have numerically close zip codes.
    """
    zip_diff = F.col("seller_zip_code_prefix").cast("double") - F.col(
        "customer_zip_code_prefix"
    )
    return {
        "zip_distance": F.log1p(F.abs(zip_diff) / _ZIP_CODES_PER_REGION),
        "crosses_states": (F.col("seller_state") != F.col("customer_state")).cast(
            "double"
        ),
    }
