"""Reading texts that are one JSON object as a whole.

Spark's parser stops where a value ends, so text after an object would go unnoticed. Here a text
becomes the first of two array elements, and the second holds the text's own checksum. Only if
exactly these two are found is the text one value, as no text can contain its checksum.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
SEAL = "_seal"


def sealed_elements(text: Column, fields: T.StructType) -> Column:
    """The text's ``fields`` and its seal as array elements; see :func:`is_one_object`."""
    sealed = F.concat(F.lit("["), text, F.lit(f',{{"{SEAL}":"'), F.sha2(text, 256), F.lit('"}]'))
    return F.from_json(sealed, T.ArrayType(T.StructType([*fields, T.StructField(SEAL, T.StringType())])), STRICT_JSON)


def is_one_object(text: Column, elements: Column) -> Column:
    """Whether ``text`` is a JSON object and nothing else, given its :func:`sealed_elements`."""
    sealed = F.get(elements, F.lit(1))[SEAL] == F.sha2(text, 256)
    return F.coalesce((F.size(elements) == 2) & sealed & F.get(elements, F.lit(0)).isNotNull()
                      & text.rlike(r"^\s*\{"), F.lit(False))
