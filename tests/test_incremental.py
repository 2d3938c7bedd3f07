import pyarrow.parquet as pq
import pytest

from claimcast.operators.incremental import ApplicationStore
from claimcast.plans import applications, applications_sql
from claimcast.sources.schemas import PROSECUTION_SOURCES
from claimcast.sources.tables import read_source
from tests.support import (
    assert_same_rows,
    make_rejection,
    make_letter,
    run_sql,
    write_tables,
)


def make_source_batch(spark, batch_dir, **rows):
    data_dir = write_tables(batch_dir, **rows)
    return [read_source(spark, data_dir, source) for source in PROSECUTION_SOURCES]


def test_merge_rewrites_only_affected_applications(spark, tmp_path):
    store = ApplicationStore(spark, tmp_path / "store")
    initial_letters = [make_letter(app_id, f"L{app_id}") for app_id in range(10)]
    store.merge(
        1, *make_source_batch(spark, tmp_path / "first", office_actions=initial_letters)
    )
    updates = {
        "office_actions": [make_letter(1, "older", "2010-01-01", art_unit=2100)],
        "rejections": [
            make_rejection("L2", "103"),
            make_rejection("not yet delivered", "102"),
        ],
        "citations": [{"app_id": 3}, {"app_id": 99}],
    }
    store.merge(2, *make_source_batch(spark, tmp_path / "later", **updates))
    changed = store.table.read_batch(2).select(
        "app_id", "art_unit", "is_103", "citation_count"
    )
    assert sorted(changed.collect()) == [
        (1, 2100, 0, 0),
        (2, 1600, 1, 0),
        (3, 1600, 0, 1),
    ]


@pytest.mark.parametrize(
    "table", ["letters", "citation_counts", "histories", "applications"]
)
def test_restart_completes_interrupted_batch(
    spark, messy_dir, tmp_path, stop_once, table
):
    stop_once(table, 2)
    with pytest.raises(InterruptedError):
        applications.application_table_upsert(spark, messy_dir, tmp_path)
    assert ApplicationStore(spark, tmp_path).table.batch_ids() == [1]
    expected = run_sql(applications_sql.APPLICATIONS_WITH_LAST_BATCH, messy_dir)
    assert_same_rows(
        applications.application_table_upsert(spark, messy_dir, tmp_path), expected
    )


@pytest.mark.parametrize("table", ["letters", "applications"])
def test_batches_cannot_be_skipped_or_reordered(spark, tmp_path, stop_once, table):
    store = ApplicationStore(spark, tmp_path / "store")
    batch = make_source_batch(spark, tmp_path / "empty")
    store.merge(5, *batch)
    with pytest.raises(ValueError, match="must rise"):
        store.merge(4, *batch)
    stop_once(table, 6)
    with pytest.raises(InterruptedError):
        store.merge(6, *batch)
    with pytest.raises(ValueError, match="Batch 6 was interrupted"):
        store.merge(7, *batch)


def test_small_late_batch_skips_unrelated_files(spark, configure, large_dir, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    store = ApplicationStore(spark, tmp_path / "store")
    store.merge(
        1, *(read_source(spark, large_dir, source) for source in PROSECUTION_SOURCES)
    )
    letter_index = pq.read_table(next(tmp_path.glob("store/letters/batch-*"))).sort_by(
        "ifw_number"
    )
    ifw_number, app_id, letter_count = (
        letter_index.slice(5000, 1).to_pylist()[0].values()
    )
    before = store.table.read().filter(f"app_id = {app_id}").first()

    # Zero all but the footer of files whose key range excludes the late batch, so reading their rows fails.
    keys = {
        "letters": ifw_number,
        "rejection_summaries": ifw_number,
        "citation_counts": app_id,
        "histories": app_id,
    }
    files = [
        (file, key)
        for table, key in keys.items()
        for file in tmp_path.glob(f"store/{table}/*/part-*")
    ]
    unrelated_files = [
        file
        for file, key in files
        if not min(file_keys := pq.read_table(file)[0].to_pylist())
        <= key
        <= max(file_keys)
    ]
    assert len(unrelated_files) >= 0.8 * len(files)
    for file in unrelated_files:
        content = file.read_bytes()
        footer_size = pq.read_metadata(file).serialized_size + 8
        file.write_bytes(content[-footer_size:].rjust(len(content), b"\0"))
        file.with_name(f".{file.name}.crc").unlink()

    late_rows = {
        "rejections": [make_rejection(ifw_number, "112")],
        "citations": [{"app_id": app_id}],
    }
    store.merge(2, *make_source_batch(spark, tmp_path / "late", **late_rows))
    after = store.table.read_batch(2).first()
    assert (after.rejection_count, after.citation_count) == (
        before.rejection_count + letter_count,
        before.citation_count + 1,
    )
