"""Tests for cleaning reports and ingesting delivered files, CSVs and the country dimension."""

import csv
import datetime
import io
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallycast.functions.dates import parse_date
from tallycast.operators.cleaning import clean_reports
from tallycast.operators.deliveries import get_accepted_records, parse_deliveries
from tallycast.plans import ingest
from tallycast.sources.csv_files import read_countries_csv, read_reports_csv
from tallycast.sources.inputs import Inputs
from tallycast.sources.outputs import Outputs
from tests.compare import assert_same_rows, rows_of
from tests.samples import HEADER, EDGE_CASE_NAMES, day, files, make_country_rows


def parse_dates(spark, date_strings) -> dict:
    df = spark.createDataFrame([(text,) for text in date_strings], "text string")
    return dict(df.select("text", parse_date(F.col("text"))).collect())


def test_parses_all_supported_date_formats(spark):
    dates = [day(12, 1, 2019) + datetime.timedelta(days=n) for n in range(460)] + [
        day(1, 2, 2099)
    ]
    expected = {
        text: date
        for date in dates
        for text in (
            f"{date:%m/%d/%Y}",
            f"{date.month}/{date.day}/{date:%y}",
            date.isoformat(),
        )
    }
    assert parse_dates(spark, expected) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_dates_parse_to_null(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    invalid_dates = [
        "",
        "2/29/2021",
        "13/1/2020",
        "0/1/2020",
        "1/1/202",
        "1/1/0000",
        "001/1/2020",
        "2020",
    ]
    invalid_dates += [
        "2020-1-05",
        "2020-01-05 00:00",
        "1/5/2020 ",
        "1/5/2020\n",
        "١/٥/٢٠٢٠",
        "2020/01/05",
    ]
    assert parse_dates(spark, invalid_dates) == dict.fromkeys(invalid_dates)


def test_unparseable_reports_are_quarantined_unchanged(spark, worked_dir, out_dir):
    cleaned = ingest.clean_observations(spark, worked_dir, out_dir)
    raw = Inputs(spark, worked_dir).observations()
    assert cleaned.count() == raw.count() - 1
    quarantined = Outputs(spark, out_dir).table("unreadable_reports").read()
    assert_same_rows(quarantined, raw.filter("observation_date = 'soon'"))


def test_strict_cleaning_raises_on_unparseable_date(spark, worked_dir):
    with pytest.raises(ValueError, match="soon"):
        ingest.clean_observations(spark, worked_dir, strict=True)


def test_missing_column_raises(spark, tables):
    input_dir = tables()
    with pytest.raises(ValueError, match="deaths"):
        clean_reports(Inputs(spark, input_dir).observations().drop("deaths"))

    path = Path(input_dir, "observations.parquet")
    pq.write_table(pq.read_table(path).drop_columns("province"), path)
    with pytest.raises(ValueError, match="province"):
        ingest.clean_observations(spark, input_dir)


def test_sorted_reports_are_globally_ordered_across_part_files(
    spark, data_dir, out_dir, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_rows = rows_of(
        ingest.sort_observations(spark, data_dir, out_dir), "position", "row_id"
    )
    [table_dir] = Outputs(spark, out_dir).table("sorted_reports").paths()
    part_files = sorted(Path(table_dir).glob("*.parquet"))
    row_ids = [
        row_id
        for part in part_files
        for row_id in pq.read_table(part)["row_id"].to_pylist()
    ]
    assert len(part_files) > 1
    assert numbered_rows == list(enumerate(row_ids, 1))


def test_lines_are_accepted_or_rejected_with_reason(spark, tables, out_dir):
    # Synthetic deliveries with deliberately malformed lines.
    lines = [
        '1/1/21,"a, ""b""",UK,1.5,NaN,',
        "",
        "1/1/21,a,UK,1,2",
        '1/1/21,a"b,UK,1,2,3',
    ]
    lines += ['1/1/21,a,UK,"1,204",2,3', 'never,"", UK ,-4,"5",6']
    input_dir = tables(
        observation_files=files("\r\n".join([HEADER, *lines]), None, HEADER.lower())
    )
    assert rows_of(ingest.ingest_observation_files(spark, input_dir, out_dir)) == [
        (1, 2, "1/1/21", 'a, "b"', "UK", 1.5, None, None),
        (1, 7, "never", None, " UK ", -4, 5, 6),
    ]
    assert rows_of(Outputs(spark, out_dir).table("refused_lines").read()) == [
        (1, 4, "bad_fields", lines[2]),
        (1, 5, "bad_fields", lines[3]),
        (1, 6, "bad_count", lines[4]),
        (2, 1, "empty_file", None),
        (3, 1, "bad_header", HEADER.lower()),
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_names_round_trip_through_csv_writer(spark, tables, quoting):
    names = [name for name in EDGE_CASE_NAMES if name and "\n" not in name] + [
        '""',
        ',",',
        ",,",
    ]
    buffer = io.StringIO()
    records = [["1/1/21", name, name, 1, 2, 3] for name in names]
    csv.writer(buffer, quoting=quoting).writerows([HEADER.split(","), *records])
    deliveries_df = Inputs(
        spark, tables(observation_files=files(buffer.getvalue()))
    ).deliveries()
    parsed_rows = rows_of(
        get_accepted_records(parse_deliveries(deliveries_df)),
        "line_no",
        "province",
        "country",
    )
    assert parsed_rows == [
        (line_no, name, name) for line_no, name in enumerate(names, 2)
    ]


def test_repartitioning_large_files_preserves_parsed_lines(spark, data_dir):
    deliveries_df = Inputs(spark, data_dir).deliveries()
    assert_same_rows(
        parse_deliveries(deliveries_df, large_file_bytes=50),
        parse_deliveries(deliveries_df),
    )


def test_report_columns_are_resolved_by_header_name(spark, tmp_path):
    path = tmp_path / "daily reports.csv"
    path.write_text(
        "No.,Recovered,Country/Region,Deaths,Province/State,Confirmed,ObservationDate\r\n"
        '1,3.0,"Korea, South",,"",1, 1/5/20\r\n'
    )
    reports = read_reports_csv(spark, str(path))
    assert rows_of(reports) == [(" 1/5/20", None, "Korea, South", 1, None, 3)]


def test_csv_missing_required_header_raises(spark, tmp_path):
    path = tmp_path / "reports.csv"
    path.write_text(HEADER.replace("Deaths", "deaths") + "\n")
    with pytest.raises(ValueError, match="Deaths"):
        read_reports_csv(spark, str(path))


def test_csv_files_with_mismatched_column_order_raise(spark, tmp_path):
    swapped_header = HEADER.replace("Deaths,Recovered", "Recovered,Deaths")
    for name, header in {"a.csv": HEADER, "b.csv": swapped_header}.items():
        (tmp_path / name).write_text(f"{header}\n1/1/21,a,UK,1,2,3\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_reports_csv(spark, str(tmp_path)).collect()


def test_countries_csv_adds_line_numbers_and_preserves_extra_columns(spark, tmp_path):
    path = tmp_path / "country list.csv"
    path.write_text(
        'Region,Country,Area (sq. mi.)\nNORTH  ,"Aland ","1,5"\nSOUTH,Aland,2\n'
    )
    countries = read_countries_csv(spark, str(path))
    assert rows_of(countries, "line_no", "dim_country", "region", "area_sq_mi") == [
        (1, "Aland ", "NORTH  ", "1,5"),
        (2, "Aland", "SOUTH", "2"),
    ]


def test_load_countries_keeps_first_occurrence_and_reports_duplicates(
    spark, tables, out_dir
):
    country_rows = make_country_rows(
        (" Aland\t", "FIRST "), ("Aland", "SECOND"), ("aland", None), (" ", "X")
    )
    countries = ingest.load_countries(
        spark, tables(countries=country_rows[::-1]), out_dir
    )
    assert rows_of(
        countries, "dim_country", "region", "area", "income", "times_listed"
    ) == [
        ("Aland", "FIRST ", None, "", 2),
        ("aland", None, None, "", 1),
    ]
    duplicates_df = Outputs(spark, out_dir).table("repeated_countries").read()
    assert rows_of(duplicates_df, "dim_country") == [("Aland",)]
