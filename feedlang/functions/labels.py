"""Derived labels: the fixed language-to-class mapping of the classifier, and posting-client names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ENGLISH_LABEL = 0
SPANISH_LABEL = 1
OTHER_LABEL = -1


def language_label(lang: Column) -> Column:
    """0 when ``lang`` is exactly 'en', 1 when exactly 'es', -1 otherwise (null included)."""
    return (
        F.when(lang == F.lit("en"), F.lit(ENGLISH_LABEL))
        .when(lang == F.lit("es"), F.lit(SPANISH_LABEL))
        .otherwise(F.lit(OTHER_LABEL))
        .cast("int")
    )


def client_name(source: Column) -> Column:
    """The visible name of the posting client in a ``source`` field such as ``<a href="...">Name</a>``;
    the whole field when it holds no link, null when it is null."""
    linked = F.regexp_extract(source, r"^<a [^>]*>(.*)</a>\z", 1)
    return F.when(linked != "", linked).otherwise(source)
