"""Jobs over the years against SQL statements of the same results and against plain versions on made rows."""

from __future__ import annotations

import datetime
import random

import pytest

from civitas.plans import histories as H
from civitas.plans import histories_sql as S

from .conftest import assert_same_as_sql

CASES = [(H.volunteer_trend_by_group, S.VOLUNTEER_TREND_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_as_sql(job(spark, data_dir), sql, data_dir)


def made_filings(spark, n: int = 400):
    """Few organizations with many amended returns, name variants, gaps between years and tied arrival times."""
    rng = random.Random(8)
    day = lambda: datetime.datetime(2019, 1, rng.randrange(1, 4))
    rows = [(i, rng.choice(["1", "2", "3"]), rng.choice(["a", "A ", "b", None]), rng.randrange(2010, 2016), day(),
             rng.choice([None, 0, -2, 5, 9, 40]), rng.choice([None, "b10", "C2", "C3", ""]), rng.choice([None, "x"])) for i in range(n)]
    return rows, spark.createDataFrame(rows, "row_id long, ein string, name_org string, tax_yr int, received_ts timestamp, "
                                             "volunteer_tot_ct long, ntee_code_nccs string, ntee_description_nccs string")


def test_trend_matches_brute_force(spark):
    rows, df = made_filings(spark)
    last, pairs = {}, {}
    for i, ein, name, year, at, v, code, about in rows:
        org = (ein, name and name.strip(" ").upper())
        last[org, year] = max(last.get((org, year), ((),)), ((at, i), v))
        if v and code is not None and about is not None:
            pairs.setdefault(ein, {}).setdefault((code, about), i)
    groups = {ein: (max(seen, key=seen.get)[0][:1].upper() or "Z") for ein, seen in pairs.items()}
    expected = {}
    for (org, year), (_, v) in last.items():
        if not v:
            continue
        before = last.get((org, year - 1), (None, None))[1]
        sums = expected.setdefault((groups.get(org[0], "Z"), year), [0] * 5)
        for k, x in enumerate((1, v, bool(before), v if before else 0, before or 0)):
            sums[k] += x
    got = {(r.major_group, r.tax_yr): list(r)[2:] for r in H.build_volunteer_trend(df).collect()}
    assert got == expected
