"""Test exact quartiles against hand-computed values and approximate ones against rank bounds."""

import math

import numpy as np
import pytest
from classmill.queries import preparation


@pytest.fixture(params=["medium_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_empty_table_profile_has_one_row_per_column(spark, empty_folder):
    for query in (preparation.summarize_wide_table, preparation.summarize_wide_approx):
        profile_df = query(spark, empty_folder).select("n", "n_missing", "median")
        assert profile_df.collect() == 4 * [(0, 0, None)]
