"""The feed parser as a ``pyspark.ml`` stage, so it can lead a Pipeline."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from feedlang.operators.records import TARGET_LANGUAGES, parse_records


class FeedRecordParser(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Appends the post text and language of each JSON line and keeps posts in the given languages.

    Input columns are kept; ``textCol`` and ``langCol`` are appended. Rows whose text is missing are
    dropped, and when ``languages`` is non-empty only rows whose language equals one of them exactly
    are kept. The input column must be a string; existing output columns are rejected.
    """

    valueCol = Param(Params._dummy(), "valueCol", "raw JSON line column", TypeConverters.toString)
    textCol = Param(Params._dummy(), "textCol", "output column for the text", TypeConverters.toString)
    langCol = Param(Params._dummy(), "langCol", "output column for the language", TypeConverters.toString)
    languages = Param(
        Params._dummy(), "languages", "languages to keep; empty keeps all", TypeConverters.toListString
    )

    def __init__(self, valueCol="value", textCol="tweet", langCol="lang", languages=TARGET_LANGUAGES):
        super().__init__()
        self._setDefault(valueCol="value", textCol="tweet", langCol="lang", languages=list(TARGET_LANGUAGES))
        self._set(valueCol=valueCol, textCol=textCol, langCol=langCol, languages=list(languages))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        languages = self.getOrDefault(self.languages)
        return parse_records(
            dataset,
            languages if languages else None,
            value_col=self.getOrDefault(self.valueCol),
            text_col=self.getOrDefault(self.textCol),
            lang_col=self.getOrDefault(self.langCol),
        )
