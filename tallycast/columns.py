"""Column names and keys shared by all jobs."""

METRICS = ("confirmed", "deaths", "recovered")

LOCATION_KEYS = ("country", "province")
LOCATION_DATE_KEYS = (*LOCATION_KEYS, "date")
SERIES_KEYS = ("metric", *LOCATION_KEYS)
SERIES_DATE_KEYS = (*SERIES_KEYS, "date")

# Maps each required report column to its CSV header.
REPORT_HEADERS = {
    "observation_date": "ObservationDate",
    "province": "Province/State",
    "country": "Country/Region",
    "confirmed": "Confirmed",
    "deaths": "Deaths",
    "recovered": "Recovered",
}

N_LAGS = 5


def lag_names(n_lags: int = N_LAGS, prefix: str = "lag") -> tuple[str, ...]:
    """Return the column names of the ``n_lags`` most recent lags, oldest first."""
    return tuple(f"{prefix}_{lag}" for lag in range(n_lags, 0, -1))


LAG_COLUMNS = lag_names()
SCALED_LAG_COLUMNS = lag_names(prefix="scaled_lag")
ENCODED_COLUMNS = ("outbreak_enc", "country_enc", "region_enc")

FEATURE_COLUMNS = (
    "metric",
    "outbreak",
    *LOCATION_DATE_KEYS,
    "value",
    "dim_country",
    "region",
    "value_scaled",
    "month",
    "week",
    *LAG_COLUMNS,
    *SCALED_LAG_COLUMNS,
    *ENCODED_COLUMNS,
)

# Tree nodes reference features by index, so changing this order breaks saved models.
CONTEXT_INPUTS = ("outbreak_enc", "region_enc", "month", "week")
MODEL_INPUTS = (*CONTEXT_INPUTS, *LAG_COLUMNS)
