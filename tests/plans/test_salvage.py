from stockpot.plans.quality.feed import salvage_broken_lines
from tests.support import assert_same_rows, feed_line, write_tables


def test_salvages_only_malformed_json_objects_and_keeps_duplicates(spark, tmp_path):
    # The malformed lines are synthetic.
    truncated_line = '\t{"name": " A ", "url": "", "image": "ht'
    raw_lines = [
        truncated_line,
        truncated_line,
        '{"name": "stray comma",}',
        '{"name": "sound"}',
        'tail", "name": "x"}',
        "{",
        "",
    ]
    data_dir = write_tables(
        tmp_path, feed_lines=[feed_line(n, line) for n, line in enumerate(raw_lines)]
    )
    expected = [
        (0, "name", " A "),
        (0, "url", ""),
        (1, "name", " A "),
        (1, "url", ""),
        (2, "name", "stray comma"),
    ]
    assert_same_rows(salvage_broken_lines(spark, data_dir), expected)
