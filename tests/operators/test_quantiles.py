import math
import random

from stockpot.operators.quantiles import compute_time_percentiles
from stockpot.sources.tables import create_local_table
from tests.support import assert_same_rows


def test_percentiles_use_nearest_rank(spark):
    rng = random.Random(3)
    groups = {
        "one": [7.5],
        "ties": [5.0] * 9 + [6.0],
        "wide": [float(2 ** rng.randrange(36)) for _ in range(301)],
    }
    rows = [(group, time) for group, times in groups.items() for time in times]
    records_df = create_local_table(
        spark, rows, {"site": "string", "total_cook_time": "double"}
    )
    percentiles = (1, 50, 90, 99)
    expected = [
        (
            group,
            len(times),
            min(times),
            *(sorted(times)[math.ceil(p * len(times) / 100) - 1] for p in percentiles),
            max(times),
        )
        for group, times in groups.items()
    ]
    assert_same_rows(
        compute_time_percentiles(records_df, "site", percentiles), expected
    )
