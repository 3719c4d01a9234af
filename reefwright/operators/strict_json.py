"""Strict JSON object parsing that rejects truncated or malformed input."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    inline,
    is_valid_utf8,
    lit,
    when,
)

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}


def parse_json_object(df: DataFrame, json_text: Column, fields_ddl: str) -> DataFrame:
    """Add ``document``, a struct with the schema ``fields_ddl``, and ``mistyped``, a type mismatch flag.

    ``document`` is null unless the text is valid UTF-8 and exactly one complete JSON object. A field
    with the wrong type is set to null without affecting the others.

    ``from_json`` stops reading after the first value, so the text is wrapped in an array and followed by a
    sentinel element. The parser reaches the sentinel only if the text is not truncated and has no trailing
    content. The array and the sentinel use a random key, so the input cannot forge the sentinel or reopen the
    array. Expanding the result with a generator stops the optimiser from duplicating the parse in each filter.
    """
    sentinel_key = f"_{secrets.token_hex(8)}"
    envelope = concat(
        lit(f'{{"{sentinel_key}":['), json_text, lit(f',{{"{sentinel_key}":true}}]}}')
    )
    schema = f"{sentinel_key} array<struct<{fields_ddl}, {sentinel_key} boolean>>, _corrupt string"
    parsed = from_json(when(is_valid_utf8(json_text), envelope), schema, _JSON_OPTIONS)
    return df.select("*", inline(array(parsed))).select(
        *df.columns,
        when(
            get(sentinel_key, 1)[sentinel_key],
            get(sentinel_key, 0).dropFields(sentinel_key),
        ).alias("document"),
        col("_corrupt").isNotNull().alias("mistyped"),
    )
