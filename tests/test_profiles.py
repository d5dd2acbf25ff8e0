"""Profile jobs against SQL statements of the same results."""

from __future__ import annotations

import pytest

from civitas.plans import profiles as P
from civitas.plans import profiles_sql as S

from .conftest import assert_same_as_sql

CASES = [
    (P.column_bounds, S.COLUMN_BOUNDS_SQL),
    (P.describe_numeric, S.DESCRIBE_SQL),
    (P.feature_skewness, S.SKEWNESS_SQL),
    (P.correlation_matrix, S.CORRELATION_SQL),
    (P.zero_counts, S.ZERO_COUNTS_SQL),
    (P.flag_counts, S.FLAG_COUNTS_SQL),
    (P.flag_rates, S.FLAG_RATES_SQL),
    (P.category_counts, S.CATEGORY_COUNTS_SQL),
    (P.feature_histograms, S.FEATURE_HISTOGRAMS_SQL),
    (P.feature_pair_grid, S.FEATURE_PAIR_GRID_SQL),
    (P.faceted_pair_grid, S.FACETED_PAIR_GRID_SQL),
    (P.group_volunteer_quartiles, S.GROUP_QUARTILES_SQL),
    (P.group_volunteer_values, S.GROUP_VALUES_SQL),
    (P.volunteer_box_stats, S.BOX_STATS_SQL),
    (P.extreme_volunteer_rows, S.EXTREME_ROWS_SQL),
    (P.indicators_to_rows, S.INDICATORS_TO_ROWS_SQL),
    (P.capped_formation_age, S.CAPPED_AGE_SQL),
    (P.top_volunteer_organizations, S.TOP_VOLUNTEERS_SQL),
    (P.label_activity_groups, S.LABEL_GROUPS_SQL),
    (P.volunteer_strata, S.VOLUNTEER_STRATA_SQL),
    (P.sample_organizations, S.SAMPLE_ORGANIZATIONS_SQL),
    (P.group_volunteer_density, S.GROUP_DENSITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_profile_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_as_sql(job(spark, data_dir), sql, data_dir, rel=1e-7)
