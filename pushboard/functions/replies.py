"""Reading the service's replies: success, and the error text a user should see.

A reply is a success when its HTTP status is 2xx. Otherwise the error text is,
first rule winning:

1. ``no reply`` when there is no status (the call timed out);
2. the text at ``error.message`` when the content type starts with
   ``application/json`` (case as written), the body is non-empty and is one
   JSON value holding a text there; the body as is when it is not. A body with
   anything after that value, or with a repeated key, is not JSON;
3. the status text when the body is null or empty;
4. the body.

The text is returned exactly, with its case, blanks and newlines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_ok(status: Column) -> Column:
    """True for a 2xx status, false otherwise (also when there is no status)."""
    return F.coalesce(status.between(200, 299), F.lit(False))


def _one_json_value(body: Column) -> Column:
    """Whether nothing follows the first JSON value of a body, which the JSON functions overlook."""
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]")))
    followed = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]")))
    return (alone == 1) & (followed == 2)


def error_message(status: Column, status_text: Column, content_type: Column, body: Column) -> Column:
    """The user-facing error text of a reply; null for a success."""
    non_empty = body.isNotNull() & (F.length(body) > 0)
    is_json = F.coalesce(content_type.startswith("application/json"), F.lit(False))
    held = F.try_variant_get(F.try_parse_json(body), "$.error.message", "variant")
    is_text = _one_json_value(body) & (F.schema_of_variant(held) == "STRING")
    message = F.when(is_text, F.try_variant_get(held, "$", "string"))
    return (
        F.when(is_ok(status), F.lit(None).cast("string"))
        .when(status.isNull(), F.lit("no reply"))
        .when(is_json & non_empty, F.coalesce(message, body))
        .when(~non_empty, status_text)
        .otherwise(body)
    )


def status_class(status: Column) -> Column:
    """``2xx``, ``4xx``, ``5xx``: the first digit of the status followed by ``xx``."""
    return F.concat(F.substring(status.cast("string"), 1, 1), F.lit("xx"))
