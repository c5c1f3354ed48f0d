"""Strict JSON decoding and encoding.

A feed line or topic message is valid when it is strict JSON forming an
object whose ``id`` is an integer. Spark's JSON reader is lenient by default
(it accepts single-quoted text), so the options below switch that off. ``decode_json``
says which texts are valid. A field of the wrong type elsewhere in a valid
object comes back as null while the row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

# Reader options that make from_json accept strict JSON only.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "allowComments": "false",
}

# Writer options that keep null fields as explicit JSON nulls.
KEEP_NULLS = {"ignoreNullFields": "false"}

# White space JSON allows around values: space, tab, line feed, carriage return.
JSON_SPACE = " \t\n\r"

# Reasons a feed line is rejected, tested in this order.
REJECT_REASONS = ("blank", "not_json", "not_object", "no_id")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Field that from_json fills with the raw text when a record did not decode
# cleanly, either broken JSON or a field of the wrong type.
_CORRUPT_FIELD = "_corrupt"
# The record's text is decoded as the one element of this array. A reader that
# stops early, or finds a second value, then misses the field after it.
_HEAD, _TAIL = '{"v":[', '],"_end":1}'
# Columns that ``decode_json`` adds besides the record.
VALID_COL = "_valid"
_PARTS_COL = "_parts"


def _wrapped(text: Column) -> Column:
    return F.concat(F.lit(_HEAD), text, F.lit(_TAIL))


def _is_whole(text: Column) -> Column:
    """Whether the wrapped text has no syntax error anywhere.

    Decodes with a schema of no real fields, so every value is skipped and no
    field can have the wrong type.
    """
    return _reads(_wrapped(text))


def _reads(text: Column) -> Column:
    schema = StructType([StructField(_CORRUPT_FIELD, StringType(), True)])
    options = {**STRICT_JSON, "columnNameOfCorruptRecord": _CORRUPT_FIELD}
    return F.from_json(text, schema, options)[_CORRUPT_FIELD].isNull()


def _keeps_brackets(text: Column) -> Column:
    """Whether the text can't close the array it is decoded in and open another.

    ``{"id":1}],"x":[2`` can. As the value of a field it is broken JSON, while a whole
    object is not. Only texts whose last bracket opens a list are decoded again, so one
    that leaves a list open around a closed one is still missed.
    """
    return ~text.rlike(r"\[[^\]]*$") | _reads(F.concat(F.lit('{"v":'), text, F.lit("}")))


# Fields whose text is a number by design. They are passed on, never stored, and
# checking their type would mean a second look at every record.
DIGIT_TEXTS = ("id_str", "timestamp_ms")
# Text that a value of another type would leave in a string field.
_NO_STRING = r"(?s)^(?:true|false|-?\d[\d.eE+-]*|\[.*\]|\{.*\})$"


def _only_strings(record: str, schema: StructType, text: str) -> Column | None:
    """Column ``record`` with null in string fields where the JSON ``text`` has another type.

    Spark's reader gives such a value as its text. Only records with a text that could
    come from one are looked at again, as a variant, which knows the type of each value.
    None if the schema has no such fields. Written as one SQL text, which is built and
    read much faster than hundreds of column objects.
    """
    doubts = []

    def checked(within: StructType, value: str, path: str) -> str:
        fields = []
        for field in within.fields:
            own, at = f"{value}.`{field.name}`", f"{path}.{field.name}"
            if isinstance(field.dataType, StructType):
                new = checked(field.dataType, own, at)
            elif isinstance(field.dataType, StringType) and field.name not in DIGIT_TEXTS:
                doubt = f"coalesce({own} rlike r'{_NO_STRING}', false)"
                doubts.append(doubt)
                kind = f"schema_of_variant(try_variant_get(try_parse_json(`{text}`), '{at}', 'variant'))"
                new = f"if({doubt} and coalesce({kind} != 'STRING', false), null, {own})"
            else:
                new = own
            fields.append(f"'{field.name}', {new}")
        return f"if({value} is null, null, named_struct({', '.join(fields)}))"

    whole = checked(schema, f"`{record}`", "$")
    return F.expr(f"if({' or '.join(doubts)}, {whole}, `{record}`)") if doubts else None


def decode_json(df: DataFrame, text: str, schema: StructType, into: str) -> DataFrame:
    """``df`` with the JSON of column ``text`` decoded into the struct ``into``.

    The column ``_valid`` says whether the text is one strict JSON object with
    an integer ``id`` and nothing before or after it but white space. A field that
    should be text and has another type is null, like any other mistyped field.

    The decode and the check of text fields are passed through one-element generators:
    plain columns would be worked out again in every later filter and field. A field of the wrong type
    marks a valid record as corrupt too, so marked records (a small share) have
    their syntax checked once more.
    """
    # Of a name repeated in one object the last value counts, in a variant too.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wide = StructType(
        [
            StructField("v", ArrayType(schema)),
            StructField("_end", LongType()),
            StructField(_CORRUPT_FIELD, StringType()),
        ]
    )
    options = {**STRICT_JSON, "columnNameOfCorruptRecord": _CORRUPT_FIELD}
    decoded = F.from_json(_wrapped(F.col(text)), wide, options)
    parts = F.col(_PARTS_COL)
    record = F.get(parts["v"], F.lit(0))
    valid = (
        (F.size(parts["v"]) == 1)
        & record["id"].isNotNull()
        & parts["_end"].isNotNull()
        & (parts[_CORRUPT_FIELD].isNull() | _is_whole(F.col(text)))
        & _keeps_brackets(F.col(text))
    )
    found = df.select("*", F.explode(F.array(decoded)).alias(_PARTS_COL)).select(
        *df.columns, record.alias(into), F.coalesce(valid, F.lit(False)).alias(VALID_COL)
    )
    typed = _only_strings(into, schema, text)
    if typed is None:
        return found
    return found.select(*df.columns, F.explode(F.array(typed)).alias(into), VALID_COL)


def encode_json(c) -> Column:
    """Encode a struct as JSON text, writing null fields as ``null``."""
    return F.to_json(_col(c), KEEP_NULLS)


def reject_reason(line) -> Column:
    """Why a rejected line is not a status: one of ``REJECT_REASONS``.

    Meant for lines already known to be rejects; it parses them once more to
    tell broken JSON from JSON that is not an object.
    """
    line = _col(line)
    schema = StructType(
        [
            StructField("v", ArrayType(StringType())),
            StructField("_end", LongType()),
            StructField(_CORRUPT_FIELD, StringType()),
        ]
    )
    parts = F.from_json(_wrapped(line), schema, {**STRICT_JSON, "columnNameOfCorruptRecord": _CORRUPT_FIELD})
    one_value = (F.size(parts["v"]) == 1) & parts["_end"].isNotNull() & parts[_CORRUPT_FIELD].isNull()
    return (
        F.when(line.isNull() | line.rlike(r"^\s*$"), F.lit("blank"))
        .when(~F.coalesce(one_value, F.lit(False)), F.lit("not_json"))
        .when(~F.ltrim(line, F.lit(JSON_SPACE)).startswith("{"), F.lit("not_object"))
        .otherwise(F.lit("no_id"))
    )
