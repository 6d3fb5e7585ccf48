import os
from collections import Counter
from datetime import UTC

from linegauge.domain.feeds import INSPECTION_FEED, LABEL_FEED
from linegauge.jobs.refresh import Warehouse
from linegauge.sources.landing import infer_field_types, write_landing_files
from linegauge.sources.small import create_small_df
from linegauge.streaming.ingest import read_raw_stream
from linegauge.streaming.runtime import run_available_now
from tests.support.records import day

# The malformed lines in this module are synthetic test data.
VALID_JSON_LINE = '{"unit_id": "u", "is_defective": 1, "note": {"by": ["lab"]}, "label_available_date": "2024-01-01"}'
MALFORMED_JSON_LINES = [
    VALID_JSON_LINE[:length] for length in range(1, len(VALID_JSON_LINE))
]
MALFORMED_JSON_LINES += [
    f"[{VALID_JSON_LINE}]",
    f"{VALID_JSON_LINE} and more",
    VALID_JSON_LINE * 2,
    f"{VALID_JSON_LINE},{VALID_JSON_LINE}",
    "{'unit_id': 'u'}",
    "null",
    "5",
]


def ingest(spark, base_dir, feed, *columns) -> Counter:
    bronze = Warehouse(spark, base_dir).bronze(feed)
    run_available_now(
        bronze.sink(
            read_raw_stream(spark, f"{base_dir}/landing", feed, stamp_landing_time=True)
        )
    )
    return Counter(map(tuple, bronze.read().select(*columns).collect()))


def write_landing_file(tmp_path, feed, file_name, lines):
    path = tmp_path / "landing" / feed.name / file_name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines), encoding="utf-8")
    return path


def test_invalid_fields_become_null_and_malformed_lines_become_null_rows(
    spark, tmp_path, folder
):
    expected_by_line = {
        VALID_JSON_LINE: ("u", 1, "2024-01-01"),
        ' {"is_defective": -7, "unit_id": " \\u00b5\\n"} ': (" µ\n", -7, None),
        '{"unit_id": 12, "is_defective": "1", "label_available_date": ""}': (
            "12",
            None,
            "",
        ),
        '{"is_defective": true, "unit_id": "b"}': ("b", None, None),
        '{"is_defective": 1.0, "unit_id": "c"}': ("c", None, None),
        '{"is_defective": {"unit_id": "inner"}, "unit_id": "d"}': ("d", None, None),
    }
    write_landing_file(
        tmp_path,
        LABEL_FEED,
        "a.json",
        [*expected_by_line, "", " \t", *MALFORMED_JSON_LINES],
    )
    expected = Counter(expected_by_line.values()) + Counter(
        {(None, None, None): len(MALFORMED_JSON_LINES)}
    )
    assert (
        ingest(spark, folder, LABEL_FEED, *LABEL_FEED.record_schema.names) == expected
    )


def test_sensor_columns_accept_only_json_numbers(spark, tmp_path, folder):
    cases = {
        "5": 5.0,
        "1e1": 10.0,
        '"5"': None,
        '"NaN"': None,
        '"Infinity"': None,
        "true": None,
        "[5]": None,
    }
    write_landing_file(
        tmp_path,
        INSPECTION_FEED,
        "a.json",
        [f'{{"pressure_bar": {text}, "voltage_v": 3.3}}' for text in cases],
    )
    expected = Counter((value, 3.3) for value in cases.values())
    assert (
        ingest(spark, folder, INSPECTION_FEED, "pressure_bar", "voltage_v") == expected
    )


def test_files_are_ingested_exactly_once_across_restarts_regardless_of_age(
    spark, tmp_path, folder
):
    expected = Counter()
    for name, landed_at in [
        ("first a+b 100%.json", day(0)),
        ("resent.json", day(1)),
        ("copied late.json", day(-400)),
    ]:
        mtime = landed_at.replace(tzinfo=UTC).timestamp()
        os.utime(
            write_landing_file(
                tmp_path, LABEL_FEED, name, [VALID_JSON_LINE, VALID_JSON_LINE]
            ),
            (mtime, mtime),
        )
        expected[name, landed_at] = 2
        assert (
            ingest(spark, folder, LABEL_FEED, "source_file", "ingestion_timestamp")
            == expected
        )


def test_write_landing_files_preserves_file_name_and_arrival_time(spark, folder):
    file_names = [
        "plain.json",
        "_hidden",
        ".dot",
        "a b+c%20=d:*?[x]{y}#.json",
        "再検査.json",
        "007",
    ]
    lines = [
        (name, 1, day(n, microseconds=n), VALID_JSON_LINE)
        for n, name in enumerate(file_names)
    ]
    schema = "file_name STRING, line_no BIGINT, landed_at TIMESTAMP, body STRING"
    write_landing_files(
        create_small_df(spark, lines, schema), f"{folder}/landing/{LABEL_FEED.name}"
    )
    expected = Counter((name, landed_at) for name, _, landed_at, _ in lines)
    assert (
        ingest(spark, folder, LABEL_FEED, "source_file", "ingestion_timestamp")
        == expected
    )


def test_schema_inference_widens_types_across_files(spark, tmp_path):
    fields = {
        "whole": ("1", "99999999999999999999", "bigint"),
        "forty digits": ("1", "-" + "9" * 40, "bigint"),
        "long with a fraction": ("1", "10000000000000000000.0", "double"),
        "beyond doubles": ("1", "1E+400", "double"),
        "repeats a key": ("null", '{"k": 1, "k": 2}', "struct"),
        "sensor 12": ('"12 \\" 34"', "null", "string"),
        "fraction": ("1", "1.0", "double"),
        "exponent": ("1", "1e2", "double"),
        "Whole": ("1", '""', "string"),
        "flag": ("true", "null", "boolean"),
        "flag or number": ("true", "1", "string"),
        "list": ("[]", '[1, "a"]', "array"),
        "object": ("{}", '{"a": 1}', "struct"),
        "list or object": ("[]", "{}", "string"),
        "time": ('"2024-01-01"', "null", "string"),
        "": ("null", "null", "string"),
    }
    for file_index in (0, 1):
        line = (
            "{"
            + ", ".join(
                f'"{name}": {values[file_index]}' for name, values in fields.items()
            )
            + "}"
        )
        path = write_landing_file(
            tmp_path,
            LABEL_FEED,
            f"{file_index}.json",
            [line, "", *MALFORMED_JSON_LINES],
        )
    inferred_types = dict(infer_field_types(spark, str(path.parent)).collect())
    assert inferred_types == {
        name: data_type for name, (_, _, data_type) in fields.items()
    }
