"""Filings jobs against SQL statements of the same results, at two scales and on dirty rows."""

from __future__ import annotations

import pytest

from civitas.plans import filings as P
from civitas.plans import filings_sql as S

from .conftest import assert_same_as_sql, duck

CASES = [
    (P.reporting_filings, S.REPORTING_ROWS_SQL),
    (P.latest_filing_with_ties, S.LATEST_WITH_TIES_SQL),
    (P.latest_filing_per_org, S.LATEST_PER_ORG_SQL),
    (P.one_filing_per_name_year, S.ONE_PER_NAME_YEAR_SQL),
    (P.distinct_filings, S.DISTINCT_CONTENT_SQL),
    (P.backfill_code_first, S.BACKFILL_FIRST_SQL),
    (P.backfill_code_last, S.BACKFILL_LAST_SQL),
    (P.backfill_code_newest, S.BACKFILL_NEWEST_SQL),
    (P.org_code_pairs, S.ORG_CODE_PAIRS_SQL),
    (P.drop_max_volunteers, S.DROP_MAX_VOLUNTEERS_SQL),
    (P.volunteers_by_category, S.VOLUNTEERS_BY_CATEGORY_SQL),
    (P.volunteer_quantiles, S.VOLUNTEER_QUANTILES_SQL),
    (P.clean_filings, S.CLEAN_FILINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_as_sql(job(spark, data_dir), sql, data_dir)


def test_staged_organizations_join_without_a_shuffle(spark, sf001):
    P.clean_filings(spark, sf001)
    latest, codes = (spark.table(t).select("ein") for t in ("latest_reporting_filings", "reporting_codes"))
    plain = spark.createDataFrame(latest.collect(), latest.schema)

    def exchanges(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")

    assert exchanges(latest.join(codes.hint("merge"), "ein")) == 0
    assert exchanges(plain.join(codes.hint("merge"), "ein")) == 1
    assert latest.join(codes, "ein").count() == codes.count()
