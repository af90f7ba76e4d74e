from stockpot.plans.changes.catalog import CATALOG_SCHEMA, RecipeCatalog
from tests.support import assert_same_rows, change_event, make_df, record


def test_merge_keeps_latest_version_with_duplicate_and_out_of_order_batches(
    spark, tmp_path
):
    archive = [
        record(1, day=9, url="kept", name="Latest Arrival"),
        record(2, day=1, url="kept", name="higher id"),
        record(3, day=31, url="replaced", name="archived"),
        record(4, url="", name="no url"),
    ]
    newer_events = [
        change_event(11, "replaced", -99_999, 0),
        change_event(13, "new", 5, 0, name="Wins Tie"),
        change_event(14, "kept", None, 0),
    ]
    older_events = [
        change_event(12, "new", 5, 9, name="loses tie"),
        change_event(15, "new", 1, 9, name="late"),
        change_event(16, None, 1, 9),
    ]

    RecipeCatalog(spark, str(tmp_path)).create(
        make_df(spark, "recipe_archive", archive)
    )
    for batch in (older_events, newer_events + newer_events, older_events):
        RecipeCatalog(spark, str(tmp_path)).merge(
            make_df(spark, "recipe_changes", batch)
        )

    catalog_df = RecipeCatalog(spark, str(tmp_path)).read()
    assert dict(catalog_df.dtypes) == CATALOG_SCHEMA
    assert_same_rows(
        catalog_df.select("url", "record_id", "event_id", "name"),
        [
            ("kept", 1, None, "latest arrival"),
            ("replaced", None, 11, None),
            ("new", None, 13, "wins tie"),
        ],
    )
