"""Test the ratings backfill and warehouse repair jobs."""

from datetime import date

import pytest

from reelmart.jobs.backfill import LOAD_LOG_TABLE, backfill_ratings
from reelmart.jobs.repair import QUARANTINE_TABLE, repair_warehouse
from reelmart.schemas import COMPANIES, DIM_RATINGS, GENRES
from reelmart.sources.delivery import Delivery
from reelmart.sources.warehouse import Warehouse, register_extract
from reelmart.storage.store import TableStore
from tests.catalogue import SECONDS_PER_DAY, NEW_YEAR_EPOCH_SECONDS
from tests.comparison import collect_sorted_rows


def test_interrupted_incremental_backfill_loads_each_export_once(
    spark, odd_dir, tmp_path, monkeypatch
):
    exports_df = Delivery(spark, odd_dir).ratings
    warehouse = register_extract(TableStore(spark, str(tmp_path)), odd_dir)
    backfill_ratings(exports_df.filter("exported_on = '2024-01-02'"), warehouse)
    monkeypatch.setattr(warehouse, "publish", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        backfill_ratings(exports_df, warehouse)

    warehouse = TableStore(spark, str(tmp_path))
    assert warehouse.read(LOAD_LOG_TABLE).count() == 1
    assert collect_sorted_rows(
        backfill_ratings(exports_df, warehouse, days_per_step=1)
    ) == [
        (date(2024, 1, 2), 2, 0, 2, 1, 6, 18),
        (date(2024, 1, 9), 2, 0, 0, 1, 6, 18),
        (date(2024, 1, 11), 0, 0, 1, 0, 6, 20),
    ]
    assert collect_sorted_rows(warehouse.read(DIM_RATINGS.name))[:3] == [
        (1, 3.5, 12, None, NEW_YEAR_EPOCH_SECONDS + 9 * SECONDS_PER_DAY),
        (8, 4.0, 1, None, -1),
        (20, 1.0, 2, 0.1, 2**31),
    ]


def test_repair_deduplicates_names_quarantines_orphans_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    repair_warehouse(spark, Warehouse.from_extract(spark, odd_dir), str(tmp_path))
    repaired = Warehouse.at(spark, str(tmp_path))
    assert collect_sorted_rows(repaired[GENRES.dimension]) == [
        (3, "Drama"),
        (4, " Comedy"),
        (7, "Unused"),
    ]
    assert collect_sorted_rows(repaired[GENRES.bridge]) == [
        (1, 3),
        (1, 4),
        (20, 3),
        (21, 3),
        (25, 3),
    ]
    assert collect_sorted_rows(repaired[COMPANIES.bridge]) == [
        (1, 2),
        (1, 11),
        (20, 2),
        (20, 11),
        (21, 2),
        (21, 11),
    ]
    assert collect_sorted_rows(
        TableStore(spark, str(tmp_path))
        .read(QUARANTINE_TABLE)
        .groupBy("reason")
        .count()
    ) == [
        ("no company", 3),
        ("no genre", 3),
        ("no name", 4),
        ("unknown movie", 4),
    ]
    rerun_report_df = repair_warehouse(spark, repaired, str(tmp_path))
    assert set(
        collect_sorted_rows(
            rerun_report_df.select("quarantined", "merged", "repointed")
        )
    ) == {(0, 0, 0)}
