"""Roster validation, de-duplication, dead letters and the retry merge on built rows."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from storepulse.operators import recovery, roster
from storepulse.sources.dead_letters import read_dead_letters, skipped_line_counts

ROSTER_SCHEMA = ("row_index bigint, source_file string, source_schema string, store_code string, "
                 "company_name string, store_name string, city_ward_name string, business_type string, "
                 "corporate_number string, store_name_jp string, city_ward_name_jp string")


def roster_rows(spark, rows):
    """Rows of (row_index, file, code, company, name, city); the other cells are NULL."""
    full = [(i, f, "jp", code, comp, name, city, None, None, None, None) for i, f, code, comp, name, city in rows]
    return spark.createDataFrame(full, ROSTER_SCHEMA)


def by_row(df):
    return {r["row_index"]: r.asDict() for r in df.collect()}


def test_validate_and_dedupe(spark):
    df = roster_rows(spark, [
        (0, "a.csv", "111", "nan", " Lawson Kita ", "Kita　", ),
        (1, "a.csv", "111", "Acme", "LAWSON KITA", "kita"),      # same store, other case
        (2, "a.csv", None, "-", "Shop", "NaN"),                  # invalid city
        (3, "a.csv", None, None, None, None),                    # entirely empty: not a line
        (4, "a.csv", None, None, "Shop", "Minato"),
        (5, "a.csv", "", None, "shop", "minato "),               # empty code equals NULL code
        (6, "b.csv", "111", None, "Lawson Kita", "Kita"),        # other file: its own store
        (7, "a.csv", "0111", None, "Lawson Kita", "Kita"),       # zero-padded code is another key
        (8, "a.csv", "x", None, "\t ", "Kita"),                  # blank name
    ])
    checked = by_row(roster.validate_stores(df))
    assert set(checked) == {0, 1, 2, 4, 5, 6, 7, 8}
    assert checked[0]["store_name"] == "Lawson Kita" and checked[0]["city_ward_name"] == "Kita"
    assert checked[0]["company_name"] is None
    assert checked[2]["reason"] == "blank_or_invalid_value"
    assert checked[8]["reason"] == "blank_or_invalid_value"
    assert checked[5]["store_code"] is None

    status = by_row(roster.dedupe_stores(df))
    assert set(status) == {0, 1, 4, 5, 6, 7}
    assert (status[1]["status"], status[1]["reason"], status[1]["store_idx"]) == ("skipped", "duplicate", 0)
    assert (status[5]["status"], status[5]["store_idx"]) == ("skipped", 4)
    assert all(status[i]["status"] == "valid" and status[i]["store_idx"] == i for i in (0, 4, 6, 7))

    log = by_row(roster.validation_log(df))
    assert len(log) == 8
    assert [log[i]["validation_status"] for i in sorted(log)] == [
        "valid", "skipped", "skipped", "valid", "skipped", "valid", "valid", "skipped"]
    assert [log[i]["validation_reason"] for i in sorted(log)] == [
        None, "duplicate", "blank_or_invalid_value", None, "duplicate", None, None, "blank_or_invalid_value"]


def test_validation_law_on_odd_tables(spark, odd_dir):
    df = spark.read.parquet(f"{odd_dir}/store_roster.parquet")
    lines = roster.non_empty_lines(df).count()
    log = roster.validation_log(df)
    assert log.count() == lines
    assert log.select("row_index").distinct().count() == lines
    valid = log.filter(F.col("validation_status") == "valid").count()
    assert valid == roster.valid_stores(df).count()


def test_dead_letters_last_line_wins(spark):
    # Dead-letter lines made up for this test.
    rec = {"store_code": "1", "company_name": None, "store_name": "S", "city_ward_name": "C"}
    lines = [
        json.dumps({"index": 3, "record": rec, "error": "timeout"}),
        "",
        '{"index": 4, "record": {"store_name": "cut',
        json.dumps({"index": "5", "record": rec, "error": "x"}),
        json.dumps({"index": 3, "record": dict(rec, store_name="S2"), "error": "boom"}),
        json.dumps({"index": 6, "record": "not an object"}),
        json.dumps({"index": 7, "record": rec}),
        json.dumps([1, 2]),
    ]
    df = spark.createDataFrame([(i, "run", "f.jsonl", line) for i, line in enumerate(lines)],
                               "line_id bigint, run_key string, file_name string, line string")
    out = {r["index"]: r for r in read_dead_letters(df).collect()}
    assert set(out) == {3, 7}
    assert (out[3]["store_name"], out[3]["error"], out[3]["line_id"]) == ("S2", "boom", 4)
    assert out[3]["company_name"] is None
    assert out[7]["error"] is None
    assert skipped_line_counts(df).collect()[0]["skipped_lines"] == 5


def export_rows(spark, rows):
    cols = recovery.MERGE_COLUMNS
    full = []
    for i, (code, status) in enumerate(rows):
        d = {c: None for c in cols}
        d.update(store_code=code, store_name=f"s{i}", status=status)
        full.append((i, *[d[c] for c in cols]))
    return spark.createDataFrame(full, "export_row bigint, " + ", ".join(f"{c} string" for c in cols))


def test_merge_retry_results_example_and_idempotence(spark):
    export = export_rows(spark, [("1", "エラー"), ("2", "成功"), ("2", "結果なし"), ("", "エラー")])
    retry = export_rows(spark, [("1", "成功")])
    merged = recovery.merge_retry_results(export, retry)
    got = [(r.store_code, r.status) for r in merged.orderBy("merged_pos").collect()]
    assert got == [("2", "結果なし"), ("1", "成功"), ("", "エラー")]
    assert [r.merged_pos for r in merged.orderBy("merged_pos").collect()] == [0, 1, 2]
    again = recovery.merge_retry_results(merged.withColumnRenamed("merged_pos", "export_row"), retry)
    assert [(r.store_code, r.status) for r in again.orderBy("merged_pos").collect()] == got


def test_sanitize_error_rows_counts(spark):
    errors = spark.createDataFrame(
        [(0, "a", "C", "n0", "x"), (1, "a", "C", "n1", "x"), (2, "A", None, " n2 ", "x"), (3, " ", None, "n3", "x")],
        "export_row bigint, store_code string, company_name string, store_name string, city_ward_name string")
    out = recovery.sanitize_error_rows(errors).orderBy("export_row").collect()
    assert [(r.export_row, r.store_code, r.store_name) for r in out] == [(0, "a", "n0"), (2, "A", "n2")]
    assert {(r.empty_ids, r.duplicate_ids) for r in out} == {(1, 1)}
    none = recovery.sanitize_error_rows(errors.limit(0)).collect()
    assert len(none) == 1 and none[0].store_code is None and none[0].empty_ids == 0


def test_extract_error_rows_needs_status(spark):
    export = export_rows(spark, [("1", " エラー\n"), ("2", "成功")]).withColumn("company_name", F.lit("c"))
    assert [r.store_code for r in recovery.extract_error_rows(export).collect()] == ["1"]
    assert recovery.extract_error_rows(export.drop("status")).count() == 0


def test_pending_stores_resume_order(spark):
    stores = spark.createDataFrame([("r", i) for i in range(5)], "run_key string, store_idx bigint")
    passes = spark.createDataFrame(
        [("r", 0, 1, "success"), ("r", 1, 1, "error"), ("r", 2, 1, "pending")],
        "run_key string, store_idx bigint, pass_no int, status string")
    dead = spark.createDataFrame([("r", 1), ("r", 4), ("other", 3)], "run_key string, index bigint")
    out = recovery.pending_stores(stores, passes, dead).orderBy("resume_pos").collect()
    assert [(r.store_idx, r.resume_pos, r.dead_lettered) for r in out] == [(4, 0, True), (2, 1, False), (3, 2, False)]
    failed_again = recovery.pending_stores(stores, passes, dead, include_failed=True).orderBy("resume_pos").collect()
    assert [r.store_idx for r in failed_again] == [1, 4, 2, 3]


def test_update_dead_letters(spark):
    ident = "store_code string, company_name string, store_name string, city_ward_name string"
    stores = spark.createDataFrame([("r", i, f"c{i}", None, f" s{i} ", "k") for i in range(4)],
                                   "run_key string, store_idx bigint, " + ident)
    passes = spark.createDataFrame(
        [("r", 0, 1, "error", "boom"), ("r", 0, 2, "success", None),   # recovered in pass 2
         ("r", 1, 1, "error", "new"),                                 # already dead-lettered: newer error
         ("r", 2, 1, "pending", None),                                # still pending: keeps its line
         ("r", 3, 1, "error", "first")],                              # new failure
        "run_key string, store_idx bigint, pass_no int, status string, error string")
    dead = spark.createDataFrame(
        [("r", 0, "c0", None, "s0", "k", "old"), ("r", 1, "c1", None, "s1", "k", "old"),
         ("r", 2, "c2", None, "s2", "k", "old")], "run_key string, index bigint, " + ident + ", error string")
    out = {r["index"]: r for r in recovery.update_dead_letters(dead, passes, stores).collect()}
    assert set(out) == {1, 2, 3}
    assert (out[1].error, out[2].error, out[3].error) == ("new", "old", "first")
    assert out[3].store_name == "s3"


def test_retry_writes_export_and_audit(spark, small_dir):
    from storepulse.plans.recovery import ErrorRetry
    from storepulse.session import prepare, shared_dir
    from storepulse.sources.tables import Tables

    tables = Tables(prepare(spark), small_dir)
    out = shared_dir(spark, "retry_test")
    merged = ErrorRetry(tables).write(out)
    audit = spark.read.parquet(f"{out}/audit").first()
    assert merged.count() == audit.rows_after == spark.read.parquet(f"{out}/export").count()
    assert audit.rows_before == tables.prior_export.count()
    unchanged = ErrorRetry(tables, tables.prior_export.where("status != 'エラー'"))
    unchanged.write(f"{out}/none")
    assert spark.read.parquet(f"{out}/none/audit").first().skip_reason == "no_error_rows"
