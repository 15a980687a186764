"""The two customer-value models as Spark ML estimators.

``BgNbdEstimator().fit(summary)`` returns a :class:`BgNbdModel` whose ``transform`` adds expected
purchases for each forecast horizon; ``GammaGammaEstimator().fit(summary)`` returns a
:class:`GammaGammaModel` whose ``transform`` adds the expected spend per purchase. Both work on a
lifetime summary (one row per customer), and fit with the distributed likelihood of
:mod:`valuelens.models.bgnbd` and :mod:`valuelens.models.gamma_gamma`.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.models import bgnbd, gamma_gamma
from valuelens.models.bgnbd import BgNbdFit
from valuelens.models.gamma_gamma import GammaGammaFit


class _SummaryColumns(Params):
    frequencyCol = Param(Params._dummy(), "frequencyCol", "invoices per customer",
                         typeConverter=TypeConverters.toString)
    recencyCol = Param(Params._dummy(), "recencyCol", "weeks from first to last purchase",
                       typeConverter=TypeConverters.toString)
    ageCol = Param(Params._dummy(), "ageCol", "weeks from first purchase to the analysis date",
                   typeConverter=TypeConverters.toString)
    monetaryCol = Param(Params._dummy(), "monetaryCol", "average spend per invoice",
                        typeConverter=TypeConverters.toString)
    penalizer = Param(Params._dummy(), "penalizer", "weight of the squared-parameter penalty",
                      typeConverter=TypeConverters.toFloat)

    def __init__(self):
        super().__init__()
        self._setDefault(frequencyCol="frequency", recencyCol="recency_weeks", ageCol="age_weeks",
                         monetaryCol="monetary")


class _BgNbdParams(_SummaryColumns):
    horizons = Param(Params._dummy(), "horizons", "forecast horizons in weeks",
                     typeConverter=TypeConverters.toListFloat)
    outputPrefix = Param(Params._dummy(), "outputPrefix", "prefix of the forecast columns",
                         typeConverter=TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(penalizer=0.001, horizons=[1.0, 4.0, 12.0], outputPrefix="expected_purchases_")


class BgNbdEstimator(Estimator, _BgNbdParams):
    """Penalized maximum-likelihood BG/NBD purchase model."""

    @keyword_only
    def __init__(self, *, penalizer=0.001, frequencyCol="frequency", recencyCol="recency_weeks",
                 ageCol="age_weeks", horizons=None, outputPrefix="expected_purchases_"):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> "BgNbdModel":
        result = bgnbd.fit(dataset, self.getOrDefault(self.penalizer), self.getOrDefault(self.frequencyCol),
                           self.getOrDefault(self.recencyCol), self.getOrDefault(self.ageCol))
        return self._copyValues(BgNbdModel(result))


class BgNbdModel(Model, _BgNbdParams):
    """A fitted purchase model; ``transform`` adds one forecast column per horizon."""

    def __init__(self, result: BgNbdFit | None = None):
        super().__init__()
        self.result = result

    @property
    def params_(self) -> bgnbd.BgNbdParams:
        return self.result.params

    def _transform(self, dataset: DataFrame) -> DataFrame:
        x, t_x, age = (self.getOrDefault(p) for p in (self.frequencyCol, self.recencyCol, self.ageCol))
        prefix = self.getOrDefault(self.outputPrefix)
        columns = [bgnbd.expected_purchases(w, x, t_x, age, self.params_).alias(f"{prefix}{w:g}")
                   for w in self.getOrDefault(self.horizons)]
        return dataset.select("*", *columns)


class _GammaGammaParams(_SummaryColumns):
    outputCol = Param(Params._dummy(), "outputCol", "expected spend per purchase",
                      typeConverter=TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(penalizer=0.01, outputCol="expected_average_profit")


class GammaGammaEstimator(Estimator, _GammaGammaParams):
    """Penalized maximum-likelihood Gamma-Gamma spend model."""

    @keyword_only
    def __init__(self, *, penalizer=0.01, frequencyCol="frequency", monetaryCol="monetary",
                 outputCol="expected_average_profit"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "GammaGammaModel":
        result = gamma_gamma.fit(dataset, self.getOrDefault(self.penalizer),
                                 self.getOrDefault(self.frequencyCol), self.getOrDefault(self.monetaryCol))
        return self._copyValues(GammaGammaModel(result))


class GammaGammaModel(Model, _GammaGammaParams):
    """A fitted spend model; ``transform`` adds the expected spend per purchase."""

    def __init__(self, result: GammaGammaFit | None = None):
        super().__init__()
        self.result = result

    @property
    def params_(self) -> gamma_gamma.GammaGammaParams:
        return self.result.params

    def _transform(self, dataset: DataFrame) -> DataFrame:
        value = gamma_gamma.expected_average_profit(
            F.col(self.getOrDefault(self.frequencyCol)), F.col(self.getOrDefault(self.monetaryCol)),
            self.params_)
        return dataset.withColumn(self.getOrDefault(self.outputCol), value)
