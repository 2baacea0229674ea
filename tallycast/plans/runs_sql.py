"""DuckDB SQL equivalent of the staged pipeline, over views named after the input tables."""

from tallycast.plans.features_sql import features_sql, values_sql
from tallycast.plans.forecasts_sql import SHIFTED_SLOTS, country_forecast_sql
from tallycast.plans.ingest_sql import INGEST_OBSERVATION_FILES_SQL, keyed_sql

DELIVERY_FORECAST_SQL = country_forecast_sql(
    features_sql(values_sql(keyed_sql(INGEST_OBSERVATION_FILES_SQL))), SHIFTED_SLOTS
)
