"""Expressions over landed API response bodies.

A body is JSON text ``{status, results: [{t, o, h, l, c, v, ...}], ...}``. ``with_parsed`` parses
each body once, strictly: anything that is not one whole JSON object is invalid, also an object
with text after it. It leaves typed columns in place of the body, so later steps never carry
response texts. The labelling expressions read these columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.schema import ERROR, NO_DATA, OK

# Fields every results element must carry.
BAR_FIELDS = ["t", "o", "h", "l", "c", "v"]

VALID = "_body_is_object"
TYPED = "_body_typed"
INCOMPLETE = "_body_incomplete"

# The parser stops after the first value, so the body is parsed as the first of two elements. The
# second one is only there when nothing else follows the body.
AFTER_BODY = "end of body"


def with_parsed(df: DataFrame, body: str = "body") -> DataFrame:
    """Replace the body by ``_body_is_object``, ``_body_typed`` and ``_body_incomplete``."""
    framed = F.concat(F.lit("["), F.col(body), F.lit(f',"{AFTER_BODY}"]'))
    # The parse is produced by a one-element generator: predicates and projections above it
    # cannot be rewritten to repeat the parse, so each body is parsed exactly once.
    parsed = df.select(
        *[c for c in df.columns if c != body],
        F.inline(F.array(F.struct(F.try_parse_json(framed).alias("_doc")))),
    )

    def part(path, kind):
        return F.try_variant_get("_doc", path, kind)

    whole = (part("$[1]", "string") == AFTER_BODY) & part("$[2]", "variant").isNull() \
        & F.startswith(F.schema_of_variant(part("$[0]", "variant")), F.lit("OBJECT"))
    elements = part("$[0].results", "array<variant>")
    typed = F.struct(
        part("$[0].status", "string").alias("status"),
        F.transform(elements, lambda e: F.struct(
            F.try_variant_get(e, "$.t", "bigint").alias("t"),
            *[F.try_variant_get(e, f"$.{f}", "double").alias(f) for f in BAR_FIELDS[1:]],
        )).alias("results"),
    )

    def lacks_field(element):
        lacks = F.lit(False)
        for field in BAR_FIELDS:
            lacks = lacks | F.try_variant_get(element, f"$.{field}", "variant").isNull()
        return lacks

    valid = F.coalesce(whole, F.lit(False))
    return parsed.withColumns({
        VALID: valid, TYPED: F.when(valid, typed),
        INCOMPLETE: valid & F.coalesce(F.exists(elements, lacks_field), F.lit(False)),
    }).drop("_doc")


def status() -> Column:
    return F.col(TYPED).getField("status")


def results() -> Column:
    return F.col(TYPED).getField("results")


def missing_field() -> Column:
    """True when some results element lacks one of t, o, h, l, c, v, or is no object at all."""
    return F.col(INCOMPLETE)


def http_ok(http_status: Column) -> Column:
    return F.coalesce(http_status.between(200, 299), F.lit(False))


def n_results() -> Column:
    """Number of results elements; 0 without results, null for bodies that are not JSON."""
    return F.when(F.col(VALID), F.when(results().isNull(), F.lit(0)).otherwise(F.size(results())))


def label(http_status: Column) -> Column:
    """OK, NO_DATA or ERROR: the rule deciding which payloads become bars.

    ERROR: no answer, a non-2xx status, a body that is not a JSON object, or a results element
    missing a bar field. NO_DATA: status not exactly 'OK', or no results. Otherwise OK.
    """
    error = (~http_ok(http_status)) | (~F.col(VALID)) | missing_field()
    no_data = F.coalesce(status() != F.lit(OK), F.lit(True)) | (
        F.coalesce(F.size(results()), F.lit(0)) <= 0
    )
    return F.when(error, F.lit(ERROR)).when(no_data, F.lit(NO_DATA)).otherwise(F.lit(OK))


def failure_reason(http_status: Column) -> Column:
    """First reason a request did not yield bars, or ``OK``.

    TRANSPORT, HTTP_<code>, INVALID_JSON, MISSING_FIELD, STATUS_<status> (STATUS_NULL when
    absent), EMPTY, else OK.
    """
    st = status()
    return (
        F.when(http_status.isNull(), F.lit("TRANSPORT"))
        .when(~http_status.between(200, 299), F.concat(F.lit("HTTP_"), http_status.cast("string")))
        .when(~F.col(VALID), F.lit("INVALID_JSON"))
        .when(missing_field(), F.lit("MISSING_FIELD"))
        .when(st.isNull(), F.lit("STATUS_NULL"))
        .when(st != F.lit(OK), F.concat(F.lit("STATUS_"), st))
        .when(F.coalesce(F.size(results()), F.lit(0)) <= 0, F.lit("EMPTY"))
        .otherwise(F.lit(OK))
    )
