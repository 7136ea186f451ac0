"""Column expressions over ML vectors.

``vector_to_array`` and the JSON form ``{type, size, indices, values}`` of a vector are the two JVM
ways to see a vector's contents from SQL; the JSON form costs only the stored entries of a sparse
vector, however wide it is.
"""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

# Widest vector read densely; wider ones are read through their sparse JSON form.
DENSE_READ_LIMIT = 1024

_VECTOR_AS_JSON = "v STRUCT<type: TINYINT, size: INT, indices: ARRAY<INT>, `values`: ARRAY<DOUBLE>>"


def sparse_form(vector: Column) -> Column:
    """``struct<type, size, indices, values>`` of an ML vector (type 0 sparse, 1 dense)."""
    return F.from_json(F.to_json(F.struct(vector.alias("v"))), _VECTOR_AS_JSON).getField("v")


def stored_entries(form: Column) -> Column:
    """``array<struct<index, value>>`` of the stored entries of a column holding ``sparse_form``."""
    values = form.getField("values")
    sparse = F.arrays_zip(form.getField("indices").alias("index"), values.alias("value"))
    dense = F.arrays_zip(F.sequence(F.lit(0), F.size(values) - 1).alias("index"), values.alias("value"))
    return F.when(form.getField("type") == 0, sparse).otherwise(dense)


def vector_element(vector: Column, position: int) -> Column:
    """One element of a small dense vector, such as a class probability."""
    return F.get(vector_to_array(vector), position)
