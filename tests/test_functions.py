from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadgate.functions import dates, text
from loadgate.functions.records import format_loader_record, ignore_if_missing
from tests import by_hand
from tests.helpers import make_df, settings

TEXT_FRAGMENTS = [
    *"aZ_-2 .é\t\n",
    "\N{NO-BREAK SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "mfg",
    "Active",
    "ENG",
    "Out",
]
text_batches = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=5).map("".join),
    min_size=50,
    max_size=200,
)
batch_settings = examples(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def apply_column_function(spark, function, values):
    df = make_df(spark, "value string", *((value,) for value in values))
    return [row[0] for row in df.select(function("value")).collect()]


@batch_settings
@given(text_batches)
def test_cleaning_matches_python_reference(spark, values):
    assert apply_column_function(spark, text.clean_id, values) == [
        v.strip().upper() or None for v in values
    ]
    assert apply_column_function(spark, text.title_case, values) == [
        v.title() for v in values
    ]
    assert apply_column_function(spark, text.clean_status, values) == [
        by_hand.clean_status(v) or None for v in values
    ]


@batch_settings
@given(text_batches)
def test_cleaning_is_idempotent(spark, values):
    for clean in (text.clean_id, text.clean_status, text.header_name):
        cleaned = apply_column_function(spark, clean, values)
        assert apply_column_function(spark, clean, cleaned) == cleaned


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (text.header_name, {" Rev  Date ": "REV__DATE", "a\tb": "A\tB", " ": None}),
        (
            text.clean_status,
            {"Mfg": "MFG", "ACTIVE": "ACTIVE", "STOPPED": "Stopped", "a,b": "A,B"},
        ),
        (text.essence, {"Hex-Bolt": "HEXBOLT", "é_½": "É_½", "---": None}),
        (text.id_suffix, {"A:B:P": ":B:P", "A:B\nC": ":B", "A": "None", None: "None"}),
        (text.words, {"a-b A_é": ["A", "B", "É"], "--": [], None: None}),
        (
            text.ascii_escaped,
            {"é\t": "\\00E9\t", "a\\": "a\\005C", "\N{GRINNING FACE}": "\\D83D\\DE00"},
        ),
        (
            lambda value: text.substring_before(value, ","),
            {" a,b,c": " a", ",b": None, "a": None},
        ),
        (
            lambda value: format_loader_record(value, ignore_if_missing(value)),
            {"a|b": "a|b|a|b", None: "|IGNORE"},
        ),
        (
            dates.decade,
            {"1/1/1998": "1990s", "2001-02-03": "2000s", "TBD": "0s", None: "0s"},
        ),
    ],
)
def test_column_function_returns_expected_values(spark, function, cases):
    assert apply_column_function(spark, function, cases) == list(cases.values())


def test_normalized_comparison_ignores_case_punctuation_and_nulls(spark):
    pairs = [("Hex-Bolt", "hex bolt"), ("---", "bolt"), (None, "bolt"), ("nut", "bolt")]
    df = make_df(spark, "a string, b string", *pairs)
    assert [
        row.a
        for row in df.where(
            text.differs_after_normalization(F.col("a"), F.col("b"))
        ).collect()
    ] == ["nut"]


def test_parses_only_valid_dates_in_supported_formats(spark):
    days = [
        "2020-02-29",
        "2021-02-29",
        "2021-2-3",
        "2/3/2021",
        "02/03/2021",
        "13/1/2021",
        "1/1/21",
    ]
    days += ["0000-01-01", "00/00/0000", "1582-10-10", " 2021-02-03", "2021", "TBD", ""]
    times = [
        "",
        " 23:59:59",
        " 24:00:00",
        " 1:02:03",
        " 10:00",
        "T10:00:00",
        " 10:00:00.5",
        "\n",
        " ",
    ]
    values = [day + time for day in days for time in times]
    assert apply_column_function(spark, dates.parsed_date, values) == [
        by_hand.parse_date(value) for value in values
    ]


def test_date_parsing_is_independent_of_session_time_zone(spark):
    dst_gap_timestamp = "2023-03-12 02:30:00"
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert apply_column_function(spark, dates.parsed_date, [dst_gap_timestamp]) == [
            datetime(2023, 3, 12, 2, 30)
        ]
        assert apply_column_function(
            spark, dates.canonical_date, ["3/12/2023 02:30:00"]
        ) == [dst_gap_timestamp]
