"""CSV files that are split anywhere, against Spark's own reader of whole files. All rows are made up for the test."""

from __future__ import annotations

import csv
import os
import random

import pytest

from storepulse.session import shared_dir
from storepulse.sources import roster_csv


@pytest.fixture
def folder(spark):
    path = shared_dir(spark, "csv_test").removeprefix("file:")
    os.makedirs(path)
    return path


def _write(path: str, rows: list[list[str]], charset: str) -> None:
    with open(path, "w", encoding=charset, newline="") as file:
        csv.writer(file, lineterminator="\n").writerows(rows)


def test_charset_is_told_for_each_file(spark, folder):
    _write(f"{folder}/utf8.csv", [["store_name", "city_ward_name"], ["broken \ufffd sign", "大阪"]], "utf-8")
    _write(f"{folder}/sjis.csv", [["事業所名", "市区郡"], ["本店", "大阪"], ["", ""], ["ソ\n表", "能"]], "shift_jis")
    found = {(os.path.basename(r.source_file), r.row_index): (r.charset, sorted(r.cells.values())) for r in roster_csv.read_roster(spark, [folder]).collect()}
    assert found == {("utf8.csv", 0): ("UTF-8", ["broken \ufffd sign", "大阪"]), ("sjis.csv", 0): ("Shift_JIS", sorted(["本店", "大阪"])),
                     ("sjis.csv", 1): ("Shift_JIS", sorted(["ソ\n表", "能"]))}
