"""Strict loads and backups change all tables or none."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from railyard.operators import backup
from railyard.plans import loading, rail
from railyard.plans.context import Job
from railyard.sources import store
from tests import golden
from tests.conftest import rows_of


def contents(spark, folder, names):
    return {n: sorted(map(str, store.read_table(spark, folder, n).collect())) for n in names if store.exists(spark, folder, n)}


TABLES = ("stations", "journeys", "stops")


def test_sound_files_load(spark, scratch_dir):
    raw = golden.write_raw(spark, f"{scratch_dir}/raw")
    checks = loading.strict_load(spark, raw, store_dir=f"{scratch_dir}/store").collect()
    assert [tuple(r) for r in checks] == [(s, True, 0, None, None) for s in ("stations", "timetable", "feed")]
    stored = {n: store.read_table(spark, f"{scratch_dir}/store", n) for n in TABLES}
    assert stored["stations"].count() == 5 and stored["journeys"].count() == 3
    assert {(r.journey_id, r.stop_type, r.station_tiploc) for r in stored["stops"].collect()} == set(golden.EXPECTED_STOPS)


def test_one_bad_record_changes_nothing(spark, scratch_dir):
    raw, kept = golden.write_raw(spark, f"{scratch_dir}/raw"), f"{scratch_dir}/store"
    loading.strict_load(spark, raw, store_dir=kept)
    before = contents(spark, kept, TABLES)
    cut_off = [("2026-01-01-09.pport", 4, "<?xml version='1.0'?><Pport><uR>"), ("2026-01-03-09.pport", 1, "<?xml version='1.0'?><Pport>")]
    spark.createDataFrame(cut_off, "file_name string, message_no bigint, message string").write.mode("append").parquet(f"{raw}/feed_messages.parquet")
    with pytest.raises(loading.BadRecords, match=r"feed: 2 bad records, first 2026-01-01-09.pport #4"):
        loading.strict_load(spark, raw, store_dir=kept)
    assert contents(spark, kept, TABLES) == before
    report = loading.strict_load(spark, raw, report_only=True).collect()
    assert tuple(report[2]) == ("feed", False, 2, "2026-01-01-09.pport", 4) and report[0].passes and report[1].passes


def failing(df):
    """The same table, of which a row can't be computed."""
    return df.withColumn(df.columns[0], F.raise_error(F.lit("stopped")).cast(df.schema[0].dataType))


def test_tables_written_together_switch_together(spark, scratch_dir):
    old, new = spark.range(3).toDF("id"), spark.range(5).toDF("id")
    store.write_tables_together({"a": old, "b": old}, scratch_dir)
    with pytest.raises(Exception, match="stopped"):
        store.write_tables_together({"a": new, "b": failing(new)}, scratch_dir)
    assert [store.read_table(spark, scratch_dir, n).count() for n in "ab"] == [3, 3]
    store.write_tables_together({"a": new, "b": new}, scratch_dir)
    assert [store.read_table(spark, scratch_dir, n).count() for n in "ab"] == [5, 5]


@pytest.fixture(scope="module")
def service(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("service"))
    tables = rail.build_all(Job.open(spark, golden.write_raw(spark, f"{folder}/raw"), f"{folder}/store"))
    # Accounts are made up.
    people = spark.createDataFrame([("1", "A@B.C ", "x", "Ann", None), ("2", "a@b.c ", "x", "Bob", "Ann")], backup.TABLES["customers"])
    empty = spark.createDataFrame([], backup.TABLES["applications"])
    return tables | {"customers": people, "administrators": people.limit(1), "applications": empty}


def test_backup_restores_equal_rows(spark, service, scratch_dir):
    backup.back_up(service, scratch_dir)
    for name, schema in backup.TABLES.items():
        restored = backup.restore(spark, scratch_dir, name)
        want = service[name].select(*(F.col(f.name).cast(f.dataType) for f in schema.fields))
        assert [(f.name, f.dataType) for f in restored.schema] == [(f.name, f.dataType) for f in schema]
        assert sorted(map(str, restored.collect())) == sorted(map(str, want.collect()))
    times = store.read_table(spark, scratch_dir, "stops").select("working_departure").collect()
    assert "08:10:30" in {r[0] for r in times}


def test_an_unfinished_backup_leaves_the_old_one(spark, service, scratch_dir):
    backup.back_up(service, scratch_dir)
    fewer = {n: df.limit(1) for n, df in service.items()}
    with pytest.raises(Exception, match="stopped"):
        backup.back_up(fewer | {"customers": failing(service["customers"])}, scratch_dir)
    assert backup.restore(spark, scratch_dir, "stations").count() == 5


def test_missing_columns_get_defaults(spark, service, scratch_dir):
    store.write_table(service["journeys"].select("id"), scratch_dir, "journeys")
    assert {tuple(r)[1:] for r in backup.restore(spark, scratch_dir, "journeys").collect()} == {(None, "OO", True, False)}


def test_profile(spark, service):
    found = {tuple(r)[:2]: tuple(r)[2:] for r in backup.profile({n: service[n] for n in ("customers", "applications")}).collect()}
    assert found["customers", "email"] == (2, 0, 2) and found["customers", "surname"] == (2, 1, 1) and found["customers", "hash"] == (2, 0, 1)
    assert found["applications", "approved"] == (0, 0, 0) and len(found) == 10


def test_loads_store_what_they_reject(spark, odd):
    """Rejects are kept beside the loaded table; a strict load fails instead."""
    job = Job.open(spark, odd)
    for load, rejects in ((rail.stations_build, rail.station_rejects), (rail.timetable_journeys_load, rail.timetable_quarantine)):
        assert load(spark, odd).count()
        stored = store.read_table(spark, job.store, rejects.__name__)
        assert stored.count() and rows_of(stored) == rows_of(rejects(spark, odd))
    with pytest.raises(PySparkException, match="strict"):
        rail.timetable_journeys_load(spark, odd, strict=True)
