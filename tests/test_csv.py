"""CSV read and write tests. All exports, including malformed lines, are synthetic."""

import csv
import re
from datetime import datetime
from itertools import product

import pytest
from pyspark.errors import PySparkException

from clicksieve.plans import loading
from clicksieve.schemas import (
    CLEAN_SUBSCRIBERS,
    CSV_LINES,
    DOUBLE,
    LONG,
    TEXT,
    TIME,
    SchemaError,
    schema,
)
from clicksieve.sources.csv_files import read_export, read_stage
from clicksieve.sources.csv_lines import validate_lines
from clicksieve.sources.raw_files import read_lines
from tests.building import BASE_ID, at, table
from tests.comparing import assert_same_rows

COLUMNS = schema(id=LONG, text=TEXT, rate=DOUBLE, time=TIME)
HEADER = "id,text,rate,time"
ACTIVITY_HEADER = (
    "subscriber_id,id,log_name,subject_id,subject_type,properties,created_at,updated_at"
)

EXPECTED_OUTCOME_BY_LINE = {
    "1,,,": "accepted",
    '+1,"",-1.5e3,2024-02-29 23:59:59.123456': "accepted",
    '"-9223372036854775808",a\\,.5,': "accepted",
    "1,,": "bad_shape",
    "1,,,,": "bad_shape",
    " ": "bad_shape",
    '1,"open,,': "bad_shape",
    '1,mid"dle,,': "bad_shape",
    '1,"closed"late,,': "bad_shape",
    '1,,,"': "bad_shape",
    '1,,,,"': "bad_shape",
    ",,,": "bad_value",
    " 1,,,": "bad_value",
    "1.0,,,": "bad_value",
    "4.68029E+17,,,": "bad_value",
    "9223372036854775808,,,": "bad_value",
    "١,,,": "bad_value",
    "1,,inf,": "bad_value",
    "1,,1d,": "bad_value",
    "1,,,2023-02-29 00:00:00": "bad_value",
    "1,,,2024-01-01 24:00:00": "bad_value",
    "1,,,2024-01-01T00:00:00": "bad_value",
    "1,,,2024-01-01 00:00:00.1234567": "bad_value",
    HEADER: "bad_value",
}


def validate(spark, *files: list[str | None]):
    rows = [
        (file_id, line_no, line)
        for file_id, lines in enumerate(files)
        for line_no, line in enumerate(lines, 1)
        if line is not None
    ]
    return validate_lines(table(spark, CSV_LINES, rows), COLUMNS, required=["id"])


def test_each_record_gets_first_matching_outcome(spark):
    validated_df = validate(spark, [HEADER, "", *EXPECTED_OUTCOME_BY_LINE])
    assert_same_rows(
        validated_df.select("line", "outcome"), list(EXPECTED_OUTCOME_BY_LINE.items())
    )


def test_parsing_matches_python_csv_reader_for_all_short_lines(spark):
    lines = [
        "".join(chars) for size in range(1, 8) for chars in product('a",', repeat=size)
    ]
    field = '("([^"]|"")*"|[^",]*)'
    valid_lines = [line for line in lines if re.fullmatch(f"{field},{field}", line)]
    expected = [
        (line, *[cell or None for cell in next(csv.reader([line]))])
        for line in valid_lines
    ]
    lines_df = table(
        spark, CSV_LINES, [(1, n, line) for n, line in enumerate(["x,y", *lines], 1)]
    )
    validated_df = validate_lines(lines_df, schema(x=TEXT, y=TEXT), required=[])
    assert_same_rows(
        validated_df.filter("outcome != 'bad_shape'").select("line", "x", "y"), expected
    )


def test_each_file_is_parsed_with_its_own_header(spark):
    validated_df = validate(
        spark,
        [
            'time,,"text",note,note,rate,id',
            f'2024-01-02 03:04:05,," a,""b"" ",x,y,2,{BASE_ID + 1}',
        ],
        ["id,text,rate", "1,,"],
        ["id,text,rate,time,id", "1,,,,1"],
        ["id,text,rate,Time", "1,,,"],
        ['id,text,rate,time,"', "1,,,"],
        [None, "1,,,"],
    )
    assert_same_rows(
        validated_df.select("file_id", "outcome", *COLUMNS.names),
        [
            (0, "accepted", BASE_ID + 1, ' a,"b" ', 2.0, datetime(2024, 1, 2, 3, 4, 5)),
            *[
                (file_id, "bad_header", None, None, None, None)
                for file_id in range(1, 6)
            ],
        ],
    )


def test_loads_valid_records_and_quarantines_rejects(spark, tmp_path, output):
    (tmp_path / "activity_exports").mkdir()
    lines = [ACTIVITY_HEADER, "7,1,,,opens,,,", "", "7,x,,,opens,,,", "7,2"]
    (tmp_path / "activity_exports" / "december.csv").write_text("\r\n".join(lines))
    loaded_df = loading.load_activity_csv(spark, str(tmp_path), output.folder.path)
    assert_same_rows(loaded_df.select("line_no", "id", "subscriber_id"), [(2, 1, 7)])
    rejected_df = output.load_table("loaded_activity").filter("outcome != 'accepted'")
    assert_same_rows(
        rejected_df.select("line_no", "outcome", "bad_column", "line"),
        [(4, "bad_value", "id", lines[3]), (5, "bad_shape", None, lines[4])],
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text("".join(f"{name}{n}\n" for n in range(1, 501)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        lines_df = read_lines(spark, str(tmp_path), CSV_LINES)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [(n, f"{name}{n}") for name in "ab" for n in range(1, 501)]
    assert_same_rows(lines_df.drop("file_id"), expected)


def test_stage_round_trips_through_csv(spark, output):
    texts = [" padded ", 'a "b", c', "a\nb", "a\r\nb", "a\rb", "\\", '\\"', '"']
    texts += ["#", "é🔬\t", "null", None]
    rates = [float("inf"), float("-inf"), 1 / 3, 1e-300, None]
    rows = [
        (
            BASE_ID + n,
            text,
            text,
            n,
            None,
            0,
            None,
            0.0,
            at(90 + n / 1e6),
            rates[n % 5],
            text,
        )
        for n, text in enumerate(texts)
    ]
    output.save_csv("stage", table(spark, CLEAN_SUBSCRIBERS, rows))
    assert_same_rows(output.load_csv("stage", CLEAN_SUBSCRIBERS), rows)


def test_read_stage_parses_inf_written_by_other_tools(spark, tmp_path):
    (tmp_path / "stage.csv").write_text(f"{HEADER}\n1,,inf,2024-01-02 03:04:05\n")
    stage_df = read_stage(spark, str(tmp_path), COLUMNS)
    assert_same_rows(stage_df, [(1, None, float("inf"), datetime(2024, 1, 2, 3, 4, 5))])


def test_read_export_maps_columns_by_name_and_rejects_invalid_files(spark, tmp_path):
    def write_and_read(name: str, text: str):
        (tmp_path / name).write_text(text)
        return read_export(spark, str(tmp_path / name), COLUMNS)

    valid_df = write_and_read(
        "sound", f'time,note,rate,text,id\n,x,1.5,"a ""b"", c\\",{BASE_ID + 1}\n'
    )
    assert_same_rows(valid_df, [(BASE_ID + 1, 'a "b", c\\', 1.5, None)])
    with pytest.raises(SchemaError, match="time is missing"):
        write_and_read("narrow", "id,text,rate\n")
    with pytest.raises(PySparkException, match="unfit time"):
        write_and_read("unfit", f"{HEADER}\n1,,,yesterday\n").collect()
