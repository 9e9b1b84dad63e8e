"""Extract view rows from the screener's full-market text export."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, transform

from marketloom.operators.records import get_latest_records
from marketloom.operators.views import field_name

# The export is merged, typed and scored as a single screen with this ID.
MARKET_SCREEN_ID = 0


def extract_export_view_rows(export: DataFrame) -> DataFrame:
    """Return the deduplicated export rows in the schema expected by ``operators.views.merge_view_rows``."""
    return get_latest_records(export, ["row_id"], ["view_code"]).select(
        lit(MARKET_SCREEN_ID).cast("long").alias("screen_id"),
        "view_code",
        col("row_id").alias("row_no"),
        transform("cells.header", field_name).alias("fields"),
        col("cells.cell").alias("cells"),
    )
