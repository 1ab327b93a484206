import pytest
from rankcast.runtime import wide_rows
from tests.helpers import settings, to_pandas

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


def test_wide_rows_preserves_custom_huge_method_limit(spark):
    with settings(spark, {HUGE_METHOD_LIMIT_KEY: "20000"}):
        with wide_rows(spark):
            assert spark.conf.get(HUGE_METHOD_LIMIT_KEY) == "20000"
        assert spark.conf.get(HUGE_METHOD_LIMIT_KEY) == "20000"
