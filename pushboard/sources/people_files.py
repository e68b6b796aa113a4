"""Person files: comma-separated lines and JSON lines, parsed with quarantine.

Both readers take a frame of raw lines (``file``, ``line_no`` and the text),
as ``spark.read.text`` or a landing table gives them, and split it into
accepted rows and rejected lines with their location and reason. A physical
line that was logged twice (same file and line number) is one line; the same
text on two lines is two rows.

Comma-separated lines are parsed entirely with built-in expressions. JSON
lines need a strict parser (no NaN, no single quotes, no trailing commas or
trailing text), which Spark's lenient JSON reader is not, so they go through
Python's standard ``json`` module in an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import datetime as _dt
import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from pushboard.session import ship_package

# Characters up to U+0020 (blanks, tabs, carriage returns) around the age field.
_CONTROL_OR_BLANK = r"^[\x{0000}-\x{0020}]+|[\x{0000}-\x{0020}]+$"
_SIGNED_DIGITS = r"^[+-]?[0-9]+$"


def unique_lines(lines: DataFrame, key: list[str]) -> DataFrame:
    """One row per physical line; rows equal in ``key`` are logged copies."""
    return lines.dropDuplicates(key)


def parse_delimited(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse ``name,age`` lines; adds ``name``, ``age`` (bigint) and ``reason`` (null when accepted).

    One leading byte-order mark is dropped; fields split on every comma,
    empties kept; the name is the first field as written; the second field,
    trimmed of characters up to U+0020, must be an optional sign and ASCII
    digits within the 32-bit range. Later fields are ignored.
    """
    text = F.regexp_replace(F.col(line_col), r"^\x{FEFF}", "")
    fields = F.split(text, ",", -1)
    age_text = F.regexp_replace(F.get(fields, 1), _CONTROL_OR_BLANK, "")
    age = F.when(age_text.rlike(_SIGNED_DIGITS), age_text.try_cast("int"))
    reason = (
        F.when(~text.contains(","), F.lit("no_comma"))
        .when(age.isNull(), F.lit("bad_age"))
    )
    return lines.select(
        "*",
        F.get(fields, 0).alias("name"),
        age.cast("bigint").alias("age"),
        reason.alias("reason"),
    )


_DATE_TEXT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", re.ASCII)
_INT64_MIN, _INT64_MAX = -(2**63), 2**63 - 1


def _reject_constant(name):
    raise ValueError(f"not strict JSON: {name}")


def _integer(digits: str) -> int | None:
    """An integer, or None for one far beyond 64 bits, which Python may refuse to read."""
    return int(digits) if len(digits) <= 20 else None


def _read(doc: str):
    return json.loads(doc, parse_constant=_reject_constant, parse_int=_integer)


_JSON_PARTS = re.compile(r'"(?:[^"\\]|\\.)*"|[\[\]{}]|[^"\[\]{}]+|"', re.DOTALL)


def _without_nested(doc: str) -> str:
    """The document with each list or object inside the top-level one checked and replaced by null."""
    levels: list[list[str]] = [[]]
    for part in _JSON_PARTS.findall(doc):
        if part in ("[", "{"):
            levels.append([part])
        elif part in ("]", "}") and len(levels) > 2:
            _read("".join([*levels.pop(), part]))
            levels[-1].append("null")
        else:
            levels[-1].append(part)
    return "".join(part for level in levels for part in level)


def _strict_object(doc: str):
    """The parsed object, or None when ``doc`` is not strict JSON with an object at the top."""
    try:
        try:
            obj = _read(doc)
        except RecursionError:  # nested too deeply to be read in one go
            obj = _read(_without_nested(doc))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _utf8_or_none(value):
    try:
        value.encode("utf-8")
    except UnicodeEncodeError:
        return None
    return value


def parse_person_json(doc: str | None):
    """(status, name, age, birthday) of one JSON line; status is ok, blank or rejected."""
    if doc is None or doc.strip(" \t\r\n") == "":
        return ("blank", None, None, None)
    obj = _strict_object(doc)
    if obj is None:
        return ("rejected", None, None, None)
    name = obj.get("name")
    name = _utf8_or_none(name) if isinstance(name, str) else None
    age = obj.get("age")
    age = age if type(age) is int and _INT64_MIN <= age <= _INT64_MAX else None
    birthday = obj.get("birthday")
    day = None
    if isinstance(birthday, str) and _DATE_TEXT.fullmatch(birthday):
        try:
            day = _dt.date(int(birthday[:4]), int(birthday[5:7]), int(birthday[8:10]))
        except ValueError:
            day = None
    return ("ok", name, age, day)


_PARSED_PERSON = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("birthday", T.DateType()),
    ]
)


@pandas_udf(_PARSED_PERSON)
def _parse_person_json_udf(docs: pd.Series) -> pd.DataFrame:
    parsed = [parse_person_json(d) for d in docs]
    return pd.DataFrame(
        {
            "status": [p[0] for p in parsed],
            "name": [p[1] for p in parsed],
            "age": pd.array([p[2] for p in parsed], dtype="Int64"),
            "birthday": [p[3] for p in parsed],
        }
    )


def parse_json_lines(lines: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Adds ``status`` (ok, blank, rejected), ``name``, ``age`` and ``birthday`` (date) per line."""
    ship_package(lines.sparkSession)
    parsed = lines.select("*", _parse_person_json_udf(F.col(doc_col)).alias("_p"))
    return parsed.select(*lines.columns, "_p.status", "_p.name", "_p.age", "_p.birthday")


#: Types that a variant may have and a JSON column can't, and what they are read as.
_READ_AS = {"OBJECT": "STRUCT", "VARIANT": "STRING", "VOID": "STRING", "DECIMAL": "DOUBLE"}
#: A quoted field name, or one of these types: no field name, as no colon follows.
_VARIANT_PARTS = re.compile(r"`(?:[^`]|``)*`|\b(OBJECT|VARIANT|VOID|DECIMAL)\b(?:\([\d, ]+\))?(?!\s*:)")


def infer_schema(lines: DataFrame, doc_col: str = "doc") -> T.StructType:
    """The columns of the JSON objects in ``doc_col``, from all of them; keys that differ by case stay apart.

    Each task merges the types that it sees, and only these results are put
    together. Values of several types become text, numbers with a fraction
    doubles. Lines that are no objects or repeat a key add nothing.
    """
    objects = lines.where(F.ltrim(doc_col).startswith("{"))
    found = objects.agg(F.schema_of_variant_agg(F.try_parse_json(doc_col))).first()[0]
    if not found or not found.startswith("OBJECT<"):
        return T.StructType()
    return T.StructType.fromDDL(_VARIANT_PARTS.sub(lambda part: _READ_AS[part[1]] if part[1] else part[0], found))


def infer_json(lines: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Read JSON lines with a schema inferred from all of them.

    Blank lines are skipped; lines that don't begin with a whole object land in
    ``_corrupt_record``. As everywhere in Spark, text after an object is ignored.
    """
    corrupt = "_corrupt_record"
    fields = [field for field in infer_schema(lines, doc_col) if field.name != corrupt]
    schema = T.StructType([*fields, T.StructField(corrupt, T.StringType())])
    read = F.from_json(doc_col, schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": corrupt})
    return lines.where(F.trim(doc_col) != "").select(read.alias("line")).select("line.*")
