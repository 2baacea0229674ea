"""Serialize and parse country forecasts as JSON, nested by country, metric and date."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.columns import METRICS
from tallycast.functions.dates import date_key
from tallycast.operators.countries import select_country_names

STATUS_KEY = "success"
ERROR_KEY = "error"

# Matches a country's line in the document, capturing its name as a JSON string and its report.
_JSON_MEMBER_PATTERN = r'(?s)^("(?:[^"\\]++|\\.)*+"):(.*),$'


def nest_forecasts(forecasts: DataFrame, countries: DataFrame) -> DataFrame:
    """Build one nested ``report`` per listed country, omitting metrics that have no forecast.

    Each group has one row per metric and forecast day, so its size is bounded by the horizon.
    """
    day_entry = F.struct(date_key(F.col("date")), "forecast")
    day_maps = (
        F.map_from_entries(
            F.sort_array(F.collect_list(F.when(F.col("metric") == metric, day_entry)))
        )
        for metric in METRICS
    )
    metric_keys = F.lit([metric.capitalize() for metric in METRICS])
    report = F.map_from_arrays(metric_keys, F.array(*day_maps))
    return (
        select_country_names(countries)
        .join(forecasts, "country", "left")
        .groupBy("country")
        .agg(F.map_filter(report, lambda _, days: F.size(days) > 0).alias("report"))
    )


def build_document_lines(reports: DataFrame, error: str | None = None) -> DataFrame:
    """Return the lines of a single JSON object: one report per line, followed by the status.

    Countries whose name collides with a status key are excluded. The document is a single file, so
    one task writes it; its size is bounded by the country list and horizon, not the input volume.
    """
    status = _status_fields(error)
    entry_json = F.to_json(F.create_map("country", "report"))
    member_line = F.concat(
        F.substr(entry_json, F.lit(2), F.length(entry_json) - 2), F.lit(",")
    )
    valid_reports = reports.filter(~F.col("country").isin(*status))
    envelope = reports.sparkSession.sql(
        "VALUES (0, :head), (2, :tail) AS frame(section, line)",
        {"head": "{", "tail": json.dumps(status)[1:]},
    )
    lines = envelope.union(valid_reports.select(F.lit(1), member_line)).repartition(1)
    return lines.sortWithinPartitions("section", "line").select("line")


def build_failure_lines(spark: SparkSession, error: str) -> DataFrame:
    """Return the lines of a document containing only ``"success": false`` and the error."""
    return build_document_lines(
        spark.sql("SELECT '' AS country, '' AS report LIMIT 0"), error
    )


def parse_document(lines: DataFrame, countries: DataFrame) -> DataFrame:
    """Parse :func:`build_document_lines` output into ``report``, ``success`` and ``error`` per listed country."""
    line = F.col("line")
    parsed_status = F.from_json(
        F.concat(F.lit("{"), line), f"{STATUS_KEY} boolean, {ERROR_KEY} string"
    )
    status = lines.filter(line.endswith("}")).select(parsed_status).scalar()
    name_array = F.from_json(
        F.format_string("[%s]", F.regexp_extract(line, _JSON_MEMBER_PATTERN, 1)),
        "array<string>",
    )
    reports = lines.filter(line.endswith(",")).select(
        F.get(name_array, 0).alias("country"),
        F.regexp_extract(line, _JSON_MEMBER_PATTERN, 2).alias("report"),
    )
    listed_df = select_country_names(countries).join(reports, "country", "left")
    return listed_df.withColumn("status", status).select(
        "country", "report", "status.*"
    )


def flatten_reports(reports: DataFrame) -> DataFrame:
    """Flatten each country's JSON ``report`` into one ``forecast`` per metric, country and date."""
    metrics = F.explode(F.from_json("report", "map<string, map<string, bigint>>"))
    return (
        reports.select("country", metrics.alias("title", "days"))
        .select("country", F.lower("title").alias("metric"), F.explode("days"))
        .selectExpr(
            "metric", "country", "CAST(key AS DATE) AS date", "value AS forecast"
        )
    )


def _status_fields(error: str | None) -> dict:
    return (
        {STATUS_KEY: True} if error is None else {STATUS_KEY: False, ERROR_KEY: error}
    )
