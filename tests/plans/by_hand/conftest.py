import pytest

from tests.support import assert_same_rows, write_tables


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a job on the given tables and checks the output column types and rows."""

    def assert_job_output(
        job,
        expected_types: str,
        expected_rows: list[tuple],
        keywords: tuple[str, ...] = (),
        **tables: list[dict]
    ) -> None:
        keyword_rows = [
            {"keyword_id": n, "keyword": keyword} for n, keyword in enumerate(keywords)
        ]
        result_df = job(
            spark,
            write_tables(tmp_path, **{"ingredient_keywords": keyword_rows} | tables),
        )
        assert (
            " ".join(data_type for _, data_type in result_df.dtypes) == expected_types
        )
        assert_same_rows(result_df, expected_rows)

    return assert_job_output
