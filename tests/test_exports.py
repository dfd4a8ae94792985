"""Test ingestion of raw CSV exports. All test files, including malformed ones, are synthetic."""

import math
import os
import random
from datetime import date

import pytest

from salescast.plans.loading import (
    infer_csv_schema,
    ingest_sales_csv,
    load_csv_inferred,
)
from salescast.sources.exports import ExportStore
from salescast.sources.schemas import SALES
from tests.support import run_duckdb, settings, to_sorted_tuples, write_table

HEADER = ",".join(SALES)
VALID_LINE = "02.01.2021,0,5,7,9.5,1"

VALUES = [
    *(
        "",
        "NA",
        "NaN",
        "null",
        "NULL",
        "nan",
        " ",
        " 7 ",
        "\t7",
        "+7",
        "-0",
        "007",
        "٧",
        "1.0",
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "0" * 30 + "1",
    ),
    *(
        "1.",
        ".5",
        ".",
        "1e3",
        "1E-3",
        "1e",
        "1e999",
        "1e-999",
        "inf",
        "5d",
        "0x1p3",
        "1_0",
        "-",
    ),
    *("29.02.2020", "29.02.2021", "29.02.1500", "1.1.2021", "01.13.2021", "01.01.0000"),
    *(
        "2021-01-01",
        "05.10.1582",
        '"7"',
        '" 7 "',
        '"1,5"',
        '""',
        '"NA"',
        '"a""b"',
        '"',
        'a"b',
    ),
    *(' "7"', '"7" ', '"7""', "7\r", "7 ", '"' + 'x""' * 20_000 + '"'),
]


def build_edge_case_files() -> dict[str, str | None]:
    valid_fields = VALID_LINE.split(",")
    lines = [
        ",".join([*valid_fields[:i], value, *valid_fields[i + 1 :]])
        for value in VALUES
        for i in (0, 2, 4)
    ]
    files = {
        "all values.csv": "\n".join([HEADER, *lines]),
        "windows+bom.csv": f"\ufeff{HEADER}\r\n{VALID_LINE}\r\n\r\n{HEADER}\r\n{VALID_LINE},1\r\n1,2\r\n \r\n",
        "reordered.csv": '"item_id",remark,item_id,"say ""hi""", shop_id\n1,"a,b",x,,3\n',
        "bad_header.csv": f'sale_date,"shop_id\n{VALID_LINE}\n1,2\n',
        "blank_header.csv": f"\n{VALID_LINE}\n7\n",
        "header_only.csv": HEADER,
        "only_bom.csv": "\ufeff",
        "empty.csv": "",
        "выгрузка [50%].csv": f"{HEADER}\n{VALID_LINE}\n{VALID_LINE}",
    }
    rng = random.Random(0)
    for i in range(60):
        rows = (
            ",".join(rng.choices(VALUES[:-3], k=2)) for _ in range(rng.randrange(4))
        )
        files[f"mixed_{i}.csv"] = "\n".join(["shop_id,item_price", *rows])
    fuzzed_lines = (
        "".join(rng.choices('",1 ', k=rng.randrange(9))) for _ in range(2000)
    )
    return files | {
        "noise.csv": "\n".join(["shop_id,item_id", *fuzzed_lines]),
        "absent.csv": None,
    }


def split(line):
    """Split a CSV line into fields with a state machine; return None if quoting is malformed."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted" and char == '"':
            state = "closed"
        elif state == "quoted" or (state == "closed" and char == '"'):
            fields[-1], state = fields[-1] + char, "quoted"
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif state == "start" and char == '"':
            state = "quoted"
        elif state == "closed" or char == '"':
            return None
        else:
            fields[-1], state = fields[-1] + char, "plain"
    return None if state == "quoted" else fields


def parse_typed_value(text, dtype):
    """Parse ``text`` as ``dtype``, returning None if it is invalid for that type."""
    allowed_chars = {
        "bigint": "+-0123456789",
        "double": "+-.eE0123456789",
        "date": ".0123456789",
    }
    try:
        if set(text) - set(allowed_chars[dtype]):
            return None
        if dtype == "bigint":
            return int(text) if -(2**63) <= int(text) < 2**63 else None
        if dtype == "double":
            return float(text) if math.isfinite(float(text)) else None
        parts = text.split(".")
        return (
            date(*map(int, parts[::-1])) if list(map(len, parts)) == [2, 2, 4] else None
        )
    except ValueError:
        return None


def parse_csv_content(content):
    """Return the header line, its fields, and row values by line number (empty if malformed)."""
    header_line, *data_lines = (
        (content or "").removeprefix("\ufeff").replace("\r\n", "\n").split("\n")
    )
    header, rows = split(header_line), {}
    for line_no, line in enumerate(data_lines, start=2):
        if line:
            fields = split(line)
            is_well_formed = header and fields and len(fields) == len(header)
            trimmed = [field.strip(" ") for field in fields] if is_well_formed else []
            rows[line_no] = [
                None if v in ("", "NA", "NaN", "null") else v for v in trimmed
            ]
    return header_line, header, rows


def expected_line_records(files):
    for name, content in sorted(files.items()):
        _, header, rows = parse_csv_content(content)
        for line_no, values in rows.items():
            raw_values = [
                values[header.index(c)] if values and c in header else None
                for c in SALES
            ]
            parsed_values = [
                text and parse_typed_value(text, dtype)
                for text, dtype in zip(raw_values, SALES.values())
            ]
            if values and parsed_values.count(None) == raw_values.count(None):
                yield name, line_no, "ok", *parsed_values
            else:
                yield name, line_no, "bad_value" if values else "bad_shape", *[None] * 6


def expected_column_types(files):
    for name, content in sorted(files.items()):
        header_line, header, rows = parse_csv_content(content)
        for i, column in enumerate(header if header_line and header else []):
            values = [row[i] for row in rows.values() if row]
            non_null_values = [value for value in values if value is not None]
            matching_types = [
                t
                for t in ("bigint", "double")
                if None not in [parse_typed_value(v, t) for v in non_null_values]
            ]
            dtype = [*matching_types, "string"][0] if non_null_values else "empty"
            yield name, i + 1, column, dtype, len(non_null_values), len(values) - len(
                non_null_values
            )


def write_input_files(folder, files):
    for name, content in files.items():
        (folder / "sales_files" / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / "sales_files" / name).write_bytes((content or "").encode())
    return str(folder)


@pytest.fixture(params=["given", "awkward"])
def exports(request, medium, tmp_path):
    if request.param == "given":
        return medium, dict(to_sorted_tuples(run_duckdb(medium, "FROM sales_files")))
    write_table(tmp_path, "sales_files", build_edge_case_files().items())
    return str(tmp_path), build_edge_case_files()


def test_every_line_is_parsed_or_rejected(spark, exports):
    folder, files = exports
    assert to_sorted_tuples(ingest_sales_csv(spark, folder)) == list(
        expected_line_records(files)
    )


def test_types_are_inferred_per_file(spark, exports):
    folder, files = exports
    assert to_sorted_tuples(infer_csv_schema(spark, folder)) == list(
        expected_column_types(files)
    )


def test_line_numbers_are_preserved_across_input_partitions(spark, tmp_path):
    folder = write_input_files(tmp_path, build_edge_case_files())
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "4000",
        "spark.sql.files.openCostInBytes": "9",
    }
    with settings(spark, small_partition_conf):
        ingested_df = ingest_sales_csv(spark, folder)
    assert to_sorted_tuples(ingested_df) == list(
        expected_line_records(build_edge_case_files())
    )
    assert to_sorted_tuples(infer_csv_schema(spark, folder)) == list(
        expected_column_types(build_edge_case_files())
    )


def test_ingestion_is_idempotent_after_interrupted_run(spark, tmp_path):
    files = {"a.csv": f"{HEADER}\n{VALID_LINE}\n{VALID_LINE}\nbroken\n"}
    output_dir = tmp_path / "out"
    ingest_sales_csv(spark, write_input_files(tmp_path, files), str(output_dir))
    files["b.csv"] = f"{HEADER}\n{VALID_LINE}\n"
    ingest_sales_csv(spark, write_input_files(tmp_path, files), str(output_dir))
    # Remove the success marker to simulate the second load failing just before its commit.
    store_dir = output_dir / "loaded_exports"
    (store_dir / "version=1" / "_SUCCESS").unlink()
    assert ExportStore(spark, str(store_dir)).sales().count() == 2

    for _ in range(2):
        ingested_df = ingest_sales_csv(
            spark, write_input_files(tmp_path, files), str(output_dir)
        )
        assert to_sorted_tuples(ingested_df) == list(expected_line_records(files))
    store = ExportStore(spark, str(store_dir))
    assert to_sorted_tuples(store.sales()) == [(date(2021, 1, 2), 0, 5, 7, 9.5, 1)] * 3
    assert to_sorted_tuples(store.quarantine()) == [("a.csv", 4, "broken", "bad_shape")]


def test_ingests_subfolders_and_skips_files_in_manifest(spark, tmp_path):
    names = ["north/a.csv", "south 50%+/day=1/a.csv", "north/old.csv"]
    files = {
        name: f"{HEADER}\n" + f"{VALID_LINE}\n" * num_lines
        for num_lines, name in enumerate(names, start=1)
    }
    input_dir = tmp_path / "in put"
    output_dir = tmp_path / "out"
    ingest_sales_csv(
        spark,
        write_input_files(input_dir, {name: files[name] for name in names[:2]}),
        output_dir,
    )
    write_input_files(input_dir, {names[2]: files[names[2]]})
    os.utime(input_dir / "sales_files" / names[2], (1e9, 1e9))
    assert to_sorted_tuples(ingest_sales_csv(spark, input_dir, output_dir)) == list(
        expected_line_records(files)
    )
    assert to_sorted_tuples(infer_csv_schema(spark, input_dir)) == list(
        expected_column_types(files)
    )

    # Corrupt the ingested data to verify that a run with no new files does not read it.
    for path in output_dir.glob("loaded_exports/*/table=sales/*.parquet"):
        path.write_bytes(b"spoilt")
    ingest_sales_csv(spark, input_dir, output_dir)
    assert len(list(output_dir.glob("loaded_exports/version=*"))) == 2


def test_values_are_cast_to_inferred_types(spark, exports):
    folder, files = exports
    rows_by_file = {
        name: parse_csv_content(content)[2] for name, content in files.items()
    }
    expected = []
    for name, column_no, column, dtype, *_ in expected_column_types(files):
        for line_no, values in rows_by_file[name].items():
            if values:
                text = values[column_no - 1]
                value = (
                    text
                    if dtype == "string" or text is None
                    else parse_typed_value(text, dtype)
                )
                typed_fields = (
                    value if dtype == t else None
                    for t in ("bigint", "double", "string")
                )
                expected.append(
                    (name, line_no, column_no, column, dtype, *typed_fields)
                )
    assert to_sorted_tuples(load_csv_inferred(spark, folder)) == sorted(expected)


def test_single_file_loads_with_inferred_schema(spark, tmp_path):
    files = {
        "a.csv": "id,size,code\n007,1.5,007\nbroken\n8,NA, x \n",
        "b.csv": "other\n1\n",
    }
    df = load_csv_inferred(spark, write_input_files(tmp_path, files), file_name="a.csv")
    assert df.dtypes == [("id", "bigint"), ("size", "double"), ("code", "string")]
    assert df.collect() == [(7, 1.5, "007"), (8, None, "x")]
