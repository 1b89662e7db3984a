"""Ride-report messages: JSON encoding and checked decoding.

Decoding parses each message once into Spark's VARIANT type, which keeps
the JSON type of every field, so a quoted number, a fraction or an extra
field is told apart without any Python code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregauge import schemas as S

INTEGER_TEXT = r"^[+-]?[0-9]+$"
# The VARIANT type of a well-formed report: exactly the eleven fields (in the
# sorted order VARIANT keeps), text fields as strings, counters as 64-bit integers.
VALID_REPORT_TYPE = "OBJECT<" + ", ".join(
    f"{f}: {'STRING' if f in S.REPORT_TEXT_FIELDS else 'BIGINT'}" for f in sorted(S.REPORT_FIELDS)) + ">"
DECODED_COLUMNS = ["msg_offset", "reject_reason"] + S.REPORT_FIELDS


def encode_reports() -> Column:
    """The eleven report fields as one JSON object (text fields as strings,
    counters as integers); a NULL field is written as JSON null, never left out."""
    return F.to_json(F.struct(*[F.col(f) for f in S.REPORT_FIELDS]), {"ignoreNullFields": "false"})


def parsed_message(value: Column) -> Column:
    """The message as VARIANT, or NULL unless the whole text is one JSON value.

    The JSON parser stops after the first value.  Inside an array with a
    closing mark, text after the value breaks the array or moves the mark.  The mark is
    a digest of the message, which no message can hold itself.
    """
    mark = F.sha2(value, 256)
    wrapped = F.try_parse_json(F.concat(F.lit("["), value, F.lit(', "'), mark, F.lit('"]')))
    whole = F.try_variant_get(wrapped, "$[1]", "string") == mark
    return F.when(whole, F.try_variant_get(wrapped, "$[0]", "variant"))


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _is_integer(field: Column) -> Column:
    kind = F.schema_of_variant(field)
    text = F.try_variant_get(field, "$", "string")
    quoted_integer = (kind == "STRING") & text.rlike(INTEGER_TEXT) & text.try_cast("long").isNotNull()
    return (kind == "BIGINT") | quoted_integer


def decode_reports(messages: DataFrame, value: str = "value") -> DataFrame:
    """Typed ride reports with a ``reject_reason``, first failing check wins.

    'malformed': NULL, empty or not a JSON object; 'missing_field': a report
    field absent or JSON null; 'bad_type': a text field not a JSON string,
    or a counter neither a JSON integer nor a string of an optionally signed
    integer within 64 bits; 'unknown_field': any other field present.
    Valid rows carry the eleven fields, text exactly as sent; rejected rows
    carry NULLs.  Other input columns pass through.  Most messages match the
    single well-formed object type and skip the per-field checks.
    """
    keep = [c for c in messages.columns if c not in S.REPORT_FIELDS and c != "reject_reason"]
    parsed = messages.withColumn("_v", parsed_message(F.col(value)))
    v = F.col("_v")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    missing = F.lit(False)
    for f in S.REPORT_FIELDS:
        fv = _field(v, f)
        missing = missing | fv.isNull() | F.is_variant_null(fv)
    bad_type = F.lit(False)
    for f in S.REPORT_TEXT_FIELDS:
        bad_type = bad_type | (F.schema_of_variant(_field(v, f)) != "STRING")
    for f in S.REPORT_NUMBER_FIELDS:
        bad_type = bad_type | ~_is_integer(_field(v, f))
    allowed = F.array(*[F.lit(f) for f in S.REPORT_FIELDS])
    extra = F.size(F.array_except(F.json_object_keys(F.col(value)), allowed))
    well_formed = F.coalesce(F.schema_of_variant(v) == VALID_REPORT_TYPE, F.lit(False))
    reason = (F.when(well_formed, F.lit(None).cast("string"))
              .when(~is_object, "malformed")
              .when(missing, "missing_field")
              .when(bad_type, "bad_type")
              .when(extra > 0, "unknown_field"))
    checked = parsed.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    typed = [F.when(ok, F.try_variant_get(v, f"$.{f}", "string")).alias(f) for f in S.REPORT_TEXT_FIELDS]
    typed += [F.when(ok, F.try_variant_get(v, f"$.{f}", "long")).alias(f) for f in S.REPORT_NUMBER_FIELDS]
    return checked.select(*keep, "reject_reason", *typed)


def valid_reports(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reject_reason").isNull())


def rejected_reports(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reject_reason").isNotNull())
