"""Decoding JSON purchase records into the typed purchase schema.

Every field is first read as text, so that numbers sent as strings, whole
numbers sent with a fraction part, and unparseable dates can be told apart
instead of silently becoming null.  The rules:

* a null, blank or JSON ``null`` value is ``empty``;
* anything that is not one JSON object is ``malformed`` (field names may be
  unquoted; unknown fields, including wrong-case ones, are ignored);
* quantity must be a whole number, as a JSON number or a numeric string;
  absent gives 0, otherwise ``bad_quantity``;
* price is a number or numeric string, absent gives 0.0, otherwise
  ``bad_price``;
* purchaseDate must match a wire form (see ``functions.wire``), absent gives
  null, otherwise ``bad_date``.

The first failing reason counts.  Rejected rows carry their position and
reason only, never the payload: it holds an unmasked card number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.functions.wire import parse_purchase_date
from retailflow.schemas import PURCHASE, PURCHASE_FIELDS

REASON = "reason"

_TEXT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in PURCHASE_FIELDS])
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "false",
}
# How numbers are written; casts alone would also take forms such as ``2d``.
NUMBER = r"^[ \t\n\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r]*$"
_INT_LO, _INT_HI = -2147483648.0, 2147483647.0
# Characters JSON treats as insignificant whitespace around a value.
JSON_BLANKS = " \t\n\r"


def _number(text: Column) -> Column:
    """The number a text writes, null where it writes none."""
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def _is_int(num: Column) -> Column:
    """Whether a number is whole and within the 32-bit range."""
    return num.isNotNull() & ~F.isnan(num) & (num == F.floor(num)) & num.between(_INT_LO, _INT_HI)


def decode_purchases(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Columns ``keep`` + the 12 purchase fields + ``reason``.

    ``reason`` is null for decoded rows; for rejected rows it names the first
    failing rule and the purchase fields are null.  Works on batch and
    streaming frames alike; everything runs as built-in expressions.
    """
    v = F.col(value)
    # Read as an element of an array with a closing mark behind it, whatever
    # follows the first object is seen instead of ignored.  The mark depends on
    # the value, so that no value can bring its own.
    mark = F.xxhash64(v).cast("string")
    text = F.concat(F.lit("["), v, F.lit(',{"quantity":"'), mark, F.lit('"}]'))
    objects = F.from_json(text, T.ArrayType(_TEXT_SCHEMA), _JSON_OPTIONS)
    # The parsed object comes out of a one-element generator so that it is
    # computed once per row: a later filter on any decoded column is pushed
    # down only as far as the generator and reads the parsed fields, instead
    # of inlining a fresh JSON parse for every field it mentions.
    staged = df.select(*keep, v.alias("_v"), F.explode(F.array(objects)).alias("_all"))

    # Numbers and dates are parsed in a step of their own: the reason and the
    # fields both need them, and would each parse them again.
    o = F.get("_all", F.lit(0))
    bare = F.trim("_v", F.lit(JSON_BLANKS))
    parsed = staged.select(
        *keep,
        o.alias("_o"),
        (F.col("_v").isNull() | (bare == "") | (bare == "null")).alias("_empty"),
        (
            o.isNull()
            | (F.size("_all") != 2)
            | ~F.get("_all", F.lit(1))["quantity"].eqNullSafe(F.xxhash64("_v").cast("string"))
            | ~bare.startswith(F.lit("{"))
            | ~bare.endswith(F.lit("}"))
        ).alias("_malformed"),
        _number(o["quantity"]).alias("_quantity"),
        _number(o["price"]).alias("_price"),
        parse_purchase_date(o["purchaseDate"]).alias("_date"),
    )
    o, quantity = F.col("_o"), F.col("_quantity")
    reason = (
        F.when(F.col("_empty"), "empty")
        .when(F.col("_malformed"), "malformed")
        .when(o["quantity"].isNotNull() & ~_is_int(quantity), "bad_quantity")
        .when(o["price"].isNotNull() & F.col("_price").isNull(), "bad_price")
        .when(o["purchaseDate"].isNotNull() & F.col("_date").isNull(), "bad_date")
    )

    typed = {
        "quantity": F.when(o["quantity"].isNull(), F.lit(0)).when(_is_int(quantity), quantity.cast("int")),
        "price": F.coalesce("_price", F.lit(0.0)),
        "purchaseDate": F.col("_date"),
    }
    fields = [typed.get(f.name, o[f.name]).cast(f.dataType).alias(f.name) for f in PURCHASE.fields]

    decoded = parsed.select(*keep, *fields, reason.alias(REASON))
    # Rejected rows keep nothing of the payload.  The record leaves through a
    # second one-element generator, so filters on ``reason`` or on decoded
    # fields stop here and read computed columns.
    record = F.struct(
        *[F.when(F.col(REASON).isNull(), F.col(f)).alias(f) for f in PURCHASE_FIELDS],
        F.col(REASON),
    )
    return decoded.select(*keep, F.inline(F.array(record)))


def split_rejects(decoded: DataFrame, seq: str = "seq") -> tuple[DataFrame, DataFrame]:
    """(accepted rows without ``reason``, rejects as ``seq, reason``)."""
    good = decoded.filter(F.col(REASON).isNull()).drop(REASON)
    bad = decoded.filter(F.col(REASON).isNotNull()).select(seq, REASON)
    return good, bad


def fail_on_reject(decoded: DataFrame, seq: str = "seq") -> DataFrame:
    """Stop with an error at the first rejected record instead of setting it aside.

    The error names the position and the reason, never the payload.  The
    check sits in a filter so that column pruning cannot drop it.
    """
    bad = F.col(REASON).isNotNull()
    stop = F.raise_error(F.concat(F.lit("undecodable record at seq "), F.col(seq).cast("string"),
                                  F.lit(": "), F.col(REASON)))
    return decoded.filter(F.when(bad, stop.cast("boolean")).otherwise(F.lit(True))).drop(REASON)
