from stockpot.plans.profile import overview, times
from tests.plans.by_hand.rows import timed_record
from tests.support import record

ARCHIVE = [
    timed_record(
        1,
        15,
        url="HTTP://WWW.A.example:80/x",
        ingredients="Beef, beef",
        recipe_yield="Serves 4-6",
        image="i",
    ),
    record(2, prep_time="PT5H", url="https://a.example", recipe_yield="10000"),
    record(3, cook_time="soon", url="a.example", ingredients="beefsteak"),
    record(4),
]


def test_summary_metrics_include_empty_records(expect):
    expect(
        overview.zero_time_share,
        "bigint bigint double",
        [(4, 2, 50)],
        recipe_archive=ARCHIVE,
    )
    expect(
        overview.ingredient_share,
        "bigint bigint double",
        [(4, 2, 50)],
        recipe_archive=ARCHIVE,
    )
    expect(
        overview.mean_prep_and_cook,
        "bigint double double",
        [(4, 75, 3.75)],
        recipe_archive=ARCHIVE,
    )


def test_missing_year_counts_as_zero_and_tied_years_are_both_peaks(expect):
    archive = [
        record(n, date_published=f"{year}-01-01")
        for n, year in enumerate([2005, 2005, 2006, 2008, 2008, "x"])
    ]
    expected = [(2005, 2, 2, True), (2006, 1, -1, False), (2008, 2, 2, True)]
    expect(
        overview.publications_per_year,
        "int bigint bigint boolean",
        expected,
        recipe_archive=archive,
    )


def test_sites_ignore_case_port_and_www(expect):
    expected = [("a.example", 2, 2, 0, 1, 1, 157.5), ("unknown", 2, 1, 2, 2, 1, None)]
    expect(
        overview.site_scorecard,
        "string bigint bigint bigint bigint bigint double",
        expected,
        recipe_archive=ARCHIVE,
    )


def test_percentiles_are_not_interpolated(expect):
    types = "string bigint double double double double double"
    expected = [("easy", 10, 1, 5, 9, 10, 10)]
    expect(
        times.cooking_time_percentiles,
        types,
        expected,
        recipe_archive=[timed_record(n, n) for n in range(11)],
    )


def test_histogram_bins_include_lower_bound_and_last_bin_is_unbounded(expect):
    expected = [
        (0, 0, 0, 0),
        (15, 1, 1, 50),
        *((start, 0, 0, 50) for start in range(30, 240, 15)),
        (240, 1, 0, 100),
    ]
    expect(
        times.cooking_time_histogram,
        "int bigint bigint double",
        expected,
        recipe_archive=ARCHIVE,
    )


def test_yield_parses_first_number_up_to_9999(expect):
    expected = [(4, 1, 15, 3.75), (0, 1, 300, None)]
    expect(
        times.time_by_yield,
        "int bigint double double",
        expected,
        recipe_archive=ARCHIVE,
    )
