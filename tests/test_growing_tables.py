"""Tables that grow by runs: the record of published matches and the label dictionary, also after a run stopped."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from roundlake.operators import flatten
from roundlake.operators.ingest import accept_documents
from roundlake.plans import dictionaries, drift, published, silver
from roundlake.plans.common import delivered_documents
from roundlake.sources.lakehouse import Lakehouse
from tests.conftest import rows_multiset
from tests.test_stored_tables import new_lake, same_rows

TABLES = {name: flatten.SILVER_TABLES[name] for name in ("kills", "smokes", "bomb_planted")}


@pytest.fixture(scope="module")
def bronze(spark, odd_dir):
    return accept_documents(delivered_documents(spark, odd_dir)).checkpoint()


@pytest.fixture(autouse=True)
def three_tables(monkeypatch):
    monkeypatch.setattr(flatten, "SILVER_TABLES", TABLES)


def assert_all_published(lake, bronze, index):
    ids = bronze.select("id").distinct().count()
    for name, flatten_fn in TABLES.items():
        rows = flatten_fn(bronze)
        assert same_rows(silver.read_silver(lake, name), rows)
        counts = {r["id"]: r["n"] for r in rows.groupBy("id").agg(F.count("*").alias("n")).collect()}
        found = index.where(F.col("table_name") == name).collect()
        assert len(found) == ids and all(r["row_count"] == counts.get(r["id"], 0) for r in found)


def test_second_run_reads_no_event_rows(spark, bronze, monkeypatch):
    lake = new_lake(spark)
    early = bronze.where("received_at < '2021-01-01'")
    published.publish_recorded(lake, early)
    read = Lakehouse.read
    asked = []
    monkeypatch.setattr(Lakehouse, "read", lambda self, layer, name: asked.append(name) or read(self, layer, name))
    published.publish_recorded(lake, bronze)
    index = published.publish_recorded(lake, bronze)
    monkeypatch.undo()
    assert not set(asked) & set(flatten.TABLE_COLUMNS)
    monkeypatch.setattr(flatten, "SILVER_TABLES", TABLES)
    assert_all_published(lake, bronze, index)


@pytest.mark.parametrize("written", [0.0, 0.5, 1.0])
def test_stopped_run_is_completed(spark, bronze, monkeypatch, written):
    """The run stops after it wrote a part of one table's rows, or all of them but no record."""
    lake = new_lake(spark)
    published.publish_recorded(lake, bronze.where("received_at < '2020-06-01'"))
    append = Lakehouse.append

    def stop(self, rows, layer, name):
        if name == "smokes":
            append(self, rows.where(F.rand(1) < written), layer, name)
            raise RuntimeError("stopped")
        append(self, rows, layer, name)

    monkeypatch.setattr(Lakehouse, "append", stop)
    with pytest.raises(RuntimeError):
        published.publish_recorded(lake, bronze)
    monkeypatch.setattr(Lakehouse, "append", append)
    assert_all_published(lake, bronze, published.publish_recorded(lake, bronze))


def test_tables_without_a_record_get_one(spark, bronze):
    lake = new_lake(spark)
    silver.publish_silver(lake, bronze.where("received_at < '2021-01-01'"), tuple(TABLES))
    assert_all_published(lake, bronze, published.publish_recorded(lake, bronze))


def test_codes_do_not_depend_on_the_loads(spark, odd_dir):
    by_year, by_quarter = (
        dictionaries.growing_label_dictionary(spark, odd_dir, lake=new_lake(spark), period=period) for period in ("year", "quarter")
    )
    assert same_rows(by_year, by_quarter)
    codes = {}
    for row in by_year.collect():
        codes.setdefault(row["column_name"], []).append((row["code"], row["first_day"]))
    assert len(codes) == 7
    for found in codes.values():
        assert [code for code, _ in sorted(found)] == list(range(len(found)))
        assert [day for _, day in sorted(found)] == sorted(day for _, day in found)


def test_known_values_keep_their_codes(spark, monkeypatch):
    lake = new_lake(spark)
    schema = "id string, kill_index int, first_day date, " + ", ".join(f"{c} string" for c in dictionaries.STRING_FEATURES)

    def load(day: int, *names: str | None) -> dict:
        # Made-up kills that differ in the killer's name only.
        rows = [(f"m{day}", i, dt.date(2021, 1, day), *["same"] * 2, name, *["same"] * 4) for i, name in enumerate(names)]
        dictionaries.extend_dictionary(lake, spark.createDataFrame(rows, schema))
        saved = dictionaries.finished_rows(lake, dictionaries.GOLD, dictionaries.CODES).where("column_name = 'killer_name'")
        return {r["value"]: r["code"] for r in saved.collect()}

    assert load(1, "b", "a", "b") == {"b": 0, "a": 1}
    monkeypatch.setattr("roundlake.sources.run_log.finish_run", lambda *args: None)
    assert load(2, "z", None) == {"b": 0, "a": 1}  # stopped before it was finished
    monkeypatch.undo()
    assert load(2, None, "a", "z") == {"b": 0, "a": 1, None: 2, "z": 3}
    assert load(3, "z", "b") == {"b": 0, "a": 1, None: 2, "z": 3}


def test_drift_of_fields_and_types(spark):
    # Made-up documents whose fields change on the second day.
    first, second = dt.date(2021, 1, 1), dt.date(2021, 1, 2)
    documents = [
        (first, {"id": "a", "n": 1, "kills": [{"t": 1.5}, {"t": 2}], "gone": None}),
        (first, {"id": "b", "n": 2, "kills": []}),
        (second, {"id": "c", "n": "3", "kills": [{"t": 1, "w": {}}, {"t": "x"}, None], "ok": True}),
    ]
    rows = spark.createDataFrame([(day, json.dumps(d)) for day, d in documents], "received_on date, document string")
    expected = [
        (first, "id", "string", 2, 1.0, True), (first, "n", "number", 2, 1.0, True), (first, "kills", "array", 2, 1.0, True),
        (first, "kills[]", "object", 1, 0.5, True), (first, "kills[].t", "number", 1, 0.5, True),
        (second, "id", "string", 1, 1.0, True), (second, "n", "string", 1, 1.0, False), (second, "kills", "array", 1, 1.0, True),
        (second, "kills[]", "object", 1, 1.0, True), (second, "kills[].t", "number", 1, 1.0, True),
        (second, "kills[].t", "string", 1, 1.0, False), (second, "kills[].w", "object", 1, 1.0, False), (second, "ok", "boolean", 1, 1.0, False),
    ]
    assert rows_multiset(drift.schema_drift(rows).collect()) == rows_multiset(expected)
    assert drift.schema_drift(rows.limit(0)).count() == 0
