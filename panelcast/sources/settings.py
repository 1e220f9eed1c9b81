"""Job settings stored in a key-value table, where the latest entry per key takes precedence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from panelcast.functions.dates import parse_iso_date
from panelcast.operators.latest import get_latest_records
from panelcast.spec import FOUR_WEEKS, Horizon

# Config keys for the forecast start date and horizon length, and the maximum horizon in days.
CUTOFF_KEY = "MAX_TRAINING_DATE"
DAYS_KEY = "NUMBER_PREDICTION_STEPS"
MAX_DAYS = 366


def parse_horizon_settings(entries_df: DataFrame) -> DataFrame:
    """Parse the latest entry for each of the two horizon keys into ``cutoff`` or ``days``.

    Both are null for an entry flagged ``is_malformed``; there is no fallback to earlier entries.
    """
    key = col("param_key")
    value = col("param_value")
    int_value = when(value.rlike(r"^[0-9]+\z"), value.try_cast("int"))
    parsed_columns = {
        "cutoff": when(key == CUTOFF_KEY, parse_iso_date(value)),
        "days": when((key == DAYS_KEY) & int_value.between(1, MAX_DAYS), int_value),
    }
    latest_df = get_latest_records(
        entries_df.where(key.isin(CUTOFF_KEY, DAYS_KEY)), ["param_key"], ["row_id"]
    )
    is_malformed = col("cutoff").isNull() & col("days").isNull()
    return latest_df.withColumns(parsed_columns).withColumn(
        "is_malformed", is_malformed
    )


def resolve_horizon(settings_df: DataFrame, default: Horizon = FOUR_WEEKS) -> Horizon:
    """Build a horizon from ``parse_horizon_settings`` output, using defaults for missing values."""
    cutoff, days = settings_df.agg(F.max("cutoff"), F.max("days")).first()
    return Horizon(cutoff or default.cutoff, days or default.days)
