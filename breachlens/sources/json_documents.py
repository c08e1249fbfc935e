"""Strict parsing of JSON documents stored in a column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, from_json, get, lit, size, when

from breachlens.functions.evaluation import prevent_pushdown

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def parse_json_document(df: DataFrame, text_column: str, fields_ddl: str) -> DataFrame:
    """Replace a JSON text column with a ``document`` struct containing the given fields.

    The struct is null unless the text is exactly one well-formed JSON object. On its own,
    ``from_json`` returns partial results for truncated input and ignores anything after the first
    value. To detect both, the text is wrapped in an array with a trailing sentinel element, and is
    valid only if the parser reaches the sentinel without errors.
    """
    wrapped = concat(lit('{"items":['), text_column, lit(',{"_text_ended":true}]}'))
    schema = f"items array<struct<{fields_ddl}, _text_ended: boolean>>, damaged string"
    items = col("document.items")
    is_valid = (
        col("document.damaged").isNull()
        & (size(items) == 2)
        & get(items, 1)["_text_ended"]
    )
    return (
        df.withColumn(
            "document",
            prevent_pushdown(from_json(wrapped, schema, _STRICT_JSON_OPTIONS)),
        )
        .withColumn("document", when(is_valid, get(items, 0)))
        .drop(text_column)
    )
