"""Small input tables for tests. All names, counts and malformed lines are synthetic."""

import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallycast.columns import METRICS
from tallycast.sources.inputs import TABLE_TYPES

NAN = float("nan")
HEADER = "ObservationDate,Province/State,Country/Region,Confirmed,Deaths,Recovered"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
}


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows, using the declared schema of the named input table."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLE_TYPES[name].items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(directory: Path, base: Path | None = None, **rows: list[tuple]) -> str:
    """Write all input tables as Parquet, appending ``rows`` to the data from ``base`` if given."""
    for name in TABLE_TYPES:
        table = make_arrow_table(name, rows.get(name, []))
        if base is not None:
            base_table = pq.read_table(
                base / f"{name}.parquet", columns=table.column_names
            )
            table = pa.concat_tables([base_table.cast(table.schema), table])
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


def day(month: int, day_of_month: int, year: int = 2020) -> datetime.date:
    return datetime.date(year, month, day_of_month)


def at(hour: int) -> datetime.datetime:
    return datetime.datetime(2020, 12, 24) + datetime.timedelta(hours=hour)


def reports(*rows: tuple, first_id: int = 1) -> list[tuple]:
    """Add IDs and a timestamp to (date, province, country, confirmed, deaths, recovered) rows."""
    return [(n, *row[:3], at(0), *row[3:]) for n, row in enumerate(rows, first_id)]


def make_country_rows(*rows: tuple, first_id: int = 1) -> list[tuple]:
    """Add sequential IDs and placeholder attributes to (name, region) rows."""
    return [(n, *row, "100", None, "2,5", "") for n, row in enumerate(rows, first_id)]


def files(*contents: str | None, first_id: int = 1) -> list[tuple]:
    return [
        (n, f"office {n}.csv", at(0), text) for n, text in enumerate(contents, first_id)
    ]


def make_stump(
    feature_index: int, threshold: float, left: float, right: float
) -> tuple:
    """Return the node arrays of a decision tree with a single split."""
    return (
        [feature_index, -1, -1],
        [threshold, 0, 0],
        [1, -1, -1],
        [2, -1, -1],
        [0, left, right],
    )


WORKED_EXAMPLE = {
    "observations": reports(
        ("01/27/2020", "Hill", "Mainland China", 100, 2, None),
        ("01/28/2020", "Hill", "Mainland China", 150, 3, 1),
        ("01/30/2020", "Hill", "China", 250000, 5, 4),
        ("1/28/20", "Shore", "Mainland China", 10, 1, 0),
        ("2020-01-28", "Shore", "China", 2, 0, 0),
        ("01/29/2020", "Shore", "Mainland China", 20, 1, 2),
        ("01/31/2020", None, "US", 3, NAN, 0),
        ("01/27/2020", None, "US", 1, 0, 0),
        ("01/28/2020", None, "US", 5, 0, 0),
        ("01/28/2020", None, "US", -5, 0, 0),
        ("01/29/2020", "Ship", "Nowhere", 7, 1, 0),
        ("01/29/2020", "Lost", None, 9, 9, 9),
        ("soon", "Hill", "China", 9, 9, 9),
        *(
            (f"01/{day_of_month}/2020", None, "Viet Nam", 2, 0, 0)
            for day_of_month in range(21, 27)
        ),
    ),
    "countries": make_country_rows(
        ("China ", "ASIA"),
        ("United States\t", "NORTHERN AMERICA"),
        (" Vietnam ", "ASIA"),
        ("Korea, South ", "ASIA"),
    ),
    # Prediction = (4 if the latest lag <= 4 else 30) + (0.25 if feature 2 <= 1 else 0.5).
    "model_trees": [
        (metric, tree_number, *tree)
        for metric in METRICS
        for tree_number, tree in enumerate(
            [make_stump(8, 4, 4, 30), make_stump(2, 1, 0.25, 0.5)], 1
        )
    ],
}

EDGE_CASE_NAMES = ["", " ", "all", "Others", "#1", '"', 'a "b", c']
EDGE_CASE_NAMES += ["two\r\nlines\n", "back\\", "\uffff", "𠮷"]
_EDGE_CASE_DATES = [
    "2/29/2020",
    "2/29/2021",
    "12/30/19",
    "1/1/21",
    "2020-1-5",
    " 1/5/2020",
    "1/5/2020\n",
]

EDGE_CASE_ROWS = {
    "observations": [
        *reports(
            *(
                (f"12/{n}/2020", name, "UK", n, n % 3, -n)
                for name in EDGE_CASE_NAMES
                for n in (7, 8, 22)
            ),
            *(
                (f"12/{n}/2020", None, name, 5, 5, n)
                for name in EDGE_CASE_NAMES
                for n in range(20, 28)
            ),
            *((text, "x" * 5000, "Undefined", 3, 2, 1) for text in _EDGE_CASE_DATES),
            *(
                ("6/1/2020", "Twice", name, 4, NAN, None)
                for name in ("US", "US", "United States")
            ),
            ("6/2/2020", "Twice", "US", 4, 1, 1),
            ("6/2/20", "Twice", "US", -4, -1, -1),
            ("6/2/2020", "Only", "Brieflandia", 1, 1, 1),
            (None, None, None, None, None, None),
            first_id=10**9,
        ),
        (-1, "12/20/2020", "On the cutoff", "UK", at(24), 1000, 1000, 1000),
        (-2, "12/21/2020", "Never issued", "UK", None, 1000, 1000, 1000),
    ],
    "observation_updates": [
        (-1, "6/2/2020", "Only", "Brieflandia", at(1), 0, None, NAN),
        (-2, "6/2/20", "Only", "Brieflandia", at(1), 9, 9, 9),
        (-3, "12/9/2020", "", "UK", None, 9, 9, 9),
        (-4, "12/23/2020", "", "UK", at(1), 30, 0, 4),
        (-4, "12/23/2020", "", "UK", at(1), 30, 0, 4),
        (-5, "12/23/2020", "", "United Kingdom", at(2), 31, 2, 0),
        (-6, "12/23/2020", None, "Aanew", None, 1, 1, 1),
        (-7, "13/13/2020", None, "UK", at(1), 1, 1, 1),
        (-8, "12/23/2020", None, None, at(1), 1, 1, 1),
    ],
    "observation_files": files(
        None,
        "",
        "\ufeff",
        "\n" + HEADER,
        HEADER,
        HEADER + ",Deaths\n1/1/21,a,UK,1,2,3,4",
        HEADER + ',"open\n1/1/21,a,UK,1,2,3,4',
        '\ufeff"Recovered",Deaths,Confirmed,,Country/Region,Province/State,ObservationDate\r\n'
        '"3",NaN,-1.50,,UK,"a ""b"", c",1/1/21\r\n\r\n'
        '"","NaN",7,x,"",,\r\n'
        "1,1,1,,UK,lone\rreturn,never\r",
        HEADER
        + f'\n1/1/21,"{'long ""name"", ' * 9000}",UK,1,2,3'
        + '\n1/1/21,a"b,UK,1,2,3\n1/1/21,"a"b,UK,1,2,3\n1/1/21,"a,UK,1,2,3\n \n,,,,,\n,,,,,,'
        + "".join(
            f"\n1/2/21,a,UK,{n},2,3"
            for n in ("1.", ".5", "+1", "1e3", " 1", "nan", "٣")
        ),
        first_id=10**9,
    ),
    "countries": make_country_rows(
        ("\u3000Brieflandia ", "A REGION OF ITS OWN"),
        ("Brieflandia", "SECOND LISTING"),
        ('a "b", c', ""),
        ("two\r\nlines", " "),
        ("𠮷", "𠮷"),
        ("\uffff", "\uffff"),
        (" \t", "BLANK"),
        (None, None),
        first_id=10**9,
    ),
}
