"""Saving fitted models that are written in Python."""

from __future__ import annotations

from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable


class Learned(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Keeps what a model has learned in one parameter of plain values, so that ``save`` and ``load`` carry it,
    also as a stage of a ``PipelineModel``. A subclass must be constructible without arguments."""

    learned = Param(Params._dummy(), "learned", "what fitting found, as plain values")

    def _learned(self, name: str) -> dict:
        return self.getOrDefault("learned")[name]
