"""The feature transform of the volunteer model as a saveable ``pyspark.ml`` Estimator.

For each numeric column: shift by the absolute minimum when it is negative;
then, for columns that contain a zero, ``log1p`` when the population skewness
is above the bound and the fourth power when it is below minus the bound; then
standardize with the mean and the population standard deviation.  Flags pass
through as doubles.  ``fit`` learns everything from its input in two aggregate
passes, so fitting on training rows only keeps test rows out of the scaling.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class _FeatureParams(Params):
    numericCols = Param(Params._dummy(), "numericCols", "numeric columns to transform", TypeConverters.toListString)
    passCols = Param(Params._dummy(), "passCols", "flag columns passed through as doubles", TypeConverters.toListString)
    skewBound = Param(Params._dummy(), "skewBound", "skewness beyond which a column is transformed", TypeConverters.toFloat)

    def __init__(self):
        super().__init__()
        self._setDefault(numericCols=[], passCols=[], skewBound=0.2)


class SkewScaler(Estimator, _FeatureParams, DefaultParamsReadable, DefaultParamsWritable):
    """Shift, skew-correct and standardize numeric columns; pass flags through."""

    @keyword_only
    def __init__(self, *, numericCols: Sequence[str] | None = None, passCols: Sequence[str] | None = None,
                 skewBound: float = 0.2):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _fit(self, df: DataFrame) -> "SkewScalerModel":
        cols = self.getOrDefault(self.numericCols)
        bound = self.getOrDefault(self.skewBound)
        first = df.agg(*[F.min(F.col(c).cast("double")).alias(f"min_{i}") for i, c in enumerate(cols)],
                       *[F.skewness(F.col(c).cast("double")).alias(f"sk_{i}") for i, c in enumerate(cols)]).first()
        plan = []
        for i, c in enumerate(cols):
            lo, sk = first[f"min_{i}"], first[f"sk_{i}"]
            shift = abs(lo) if lo is not None and lo < 0 else 0.0
            # After the shift a column contains 0 exactly when its minimum was at or below 0.
            has_zero = lo is not None and lo <= 0
            kind = "none"
            if has_zero and sk is not None:
                kind = "log1p" if sk > bound else ("pow4" if sk < -bound else "none")
            plan.append({"col": c, "shift": shift, "kind": kind})
        exprs = [_transformed(p).alias(p["col"]) for p in plan]
        moments = df.select(*exprs).agg(*[F.avg(p["col"]).alias(f"m_{i}") for i, p in enumerate(plan)],
                                        *[F.stddev_pop(p["col"]).alias(f"s_{i}") for i, p in enumerate(plan)]).first()
        for i, p in enumerate(plan):
            p["mean"] = moments[f"m_{i}"] or 0.0
            p["std"] = moments[f"s_{i}"] or 0.0
        model = SkewScalerModel(plan=json.dumps(plan), passCols=self.getOrDefault(self.passCols))
        return self._copyValues(model)


def _transformed(p: dict):
    x = F.col(p["col"]).cast("double") + F.lit(p["shift"])
    if p["kind"] == "log1p":
        return F.log1p(F.greatest(x, F.lit(0.0)))
    if p["kind"] == "pow4":
        return F.pow(x, 4)
    return x


class SkewScalerModel(Model, _FeatureParams, DefaultParamsReadable, DefaultParamsWritable):
    plan = Param(Params._dummy(), "plan", "learned shift, transform, mean and deviation per column (JSON)",
                 TypeConverters.toString)

    @keyword_only
    def __init__(self, *, plan: str | None = None, passCols: Sequence[str] | None = None):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def columns_plan(self) -> list[dict]:
        return json.loads(self.getOrDefault(self.plan))

    def _transform(self, df: DataFrame) -> DataFrame:
        plan = self.columns_plan()
        out = {}
        for p in plan:
            t = _transformed(p)
            out[p["col"]] = F.lit(0.0) if not p["std"] else (t - F.lit(p["mean"])) / F.lit(p["std"])
        for c in self.getOrDefault(self.passCols):
            out[c] = F.col(c).cast("int").cast("double")
        return df.withColumns(out)
