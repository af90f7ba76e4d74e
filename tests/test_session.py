import pytest

from stockpot.session import temporary_setting


@pytest.mark.parametrize(
    "name", ["spark.sql.shuffle.partitions", "spark.sql.files.maxRecordsPerFile"]
)
def test_temporary_setting_restores_set_and_unset_keys_after_failure(spark, name):
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), temporary_setting(spark, name, 77):
        assert spark.conf.get(name) == "77"
        raise InterruptedError
    assert spark.conf.getAll == original_conf
