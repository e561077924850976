"""Tests for loading, validating and preparing input data."""

import csv
import json
import math

import pytest

from riskloom import cli
from riskloom.functions.text import NULL_MARKERS
from riskloom.plans import quality
from riskloom.schema import RUN_TABLES, SCHEMAS
from riskloom.sources.tables import Inputs
from tests import awkward
from tests.support import assert_same_rows, make_input_table, settings


def quote_csv_field(text):
    return '"' + text.replace('"', '""') + '"'


def normalise_missing(value):
    is_missing = value in NULL_MARKERS or (
        isinstance(value, float) and math.isnan(value)
    )
    return None if is_missing else value


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_load_csv_preserves_values_and_converts_null_markers(spark, tmp_path, quoting):
    tables = awkward.tables()
    for name in RUN_TABLES:
        columns = SCHEMAS[name].names[::-1]
        with open(
            tmp_path / f"{name.replace('test', 'later')}.csv",
            "w",
            newline="",
            encoding="utf-8",
        ) as file:
            writer = csv.writer(file, quoting=quoting, lineterminator="\n")
            writer.writerow(
                {"user_id": "user", "age": "years"}.get(column, column)
                for column in columns
            )
            writer.writerows(
                [row.get(column) for column in columns] for row in tables[name]
            )

    file_args = [
        f"--file=test_{kind}=later_{kind}.csv" for kind in ("base", "op", "trans")
    ]
    assert (
        cli.main(
            [
                "load-csv",
                str(tmp_path),
                str(tmp_path / "out"),
                "--rename",
                "years=age",
                *file_args,
            ]
        )
        == 0
    )
    for name in RUN_TABLES:
        expected = make_input_table(
            name,
            [
                {c: normalise_missing(value) for c, value in row.items()}
                for row in tables[name]
            ],
        )
        if name == "train_trans":
            expected = expected.group_by(expected.column_names).aggregate([])
        assert_same_rows(Inputs(spark, tmp_path / "out").table(name), expected)


def test_validate_writes_invalid_rows_with_violated_rule(spark, awkward_dir, tmp_path):
    quality.validate(spark, awkward_dir, tmp_path)
    violations = spark.read.parquet(str(tmp_path / "offending_rows")).toPandas()
    assert sorted(violations.query("rule == 'no_profile'").user_id) == ["u00", "u01"]
    assert list(violations.query("rule == 'also_labelled'").user_id) == ["u05"]
    user_violations = violations.query(
        "table_name == 'test_trans' and user_id == 't10'"
    )
    assert dict(zip(user_violations.rule, user_violations.bad_rows, strict=True)) == {
        "repeated_row": 19,
        "null_amount": 20,
    }
    assert {json.loads(record)["type1"] for record in user_violations.record} == {
        "brand new"
    }
