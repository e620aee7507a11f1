"""Payload filters: checking filter JSON and evaluating it against points.

A filter has up to three clause lists: ``must`` (all hold), ``must_not``
(none holds) and ``should`` (at least one holds, when the list is not
empty). A condition is ``{key, match: {value}}`` or ``{key, range: {gte,
lte, gt, lt}}``:

* match: strings equal exactly, numbers by value (42 = 42.0), booleans
  only booleans; a string never equals a number;
* range: numeric values within the inclusive or strict bounds;
* a dotted key follows nested objects; when the addressed value is an
  array, the condition holds if any element satisfies it;
* a missing key, a JSON null, a wrong type or a null payload make a
  condition false, so ``must_not`` keeps such points.

Filters are parsed once per request (a small Arrow helper); the parsed
conditions travel as an array column, and each point carries a map from
path to typed value, so evaluation is a higher-order-function expression
in the JVM on each (request, point) pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorbay.functions import payload as pl

NUMERIC = ("integer", "float")  # payload type names that compare as numbers


def with_parsed_filter(df: DataFrame, filter_col: str = "filter", prefix: str = "f") -> DataFrame:
    """Add ``{prefix}_reason``, ``{prefix}_n`` and ``{prefix}_conds`` from a filter JSON column."""
    tmp = f"_{prefix}_parsed"
    return (df.withColumn(tmp, pl.parse_filter(F.col(filter_col)))
            .withColumn(f"{prefix}_reason", F.col(f"{tmp}.reason"))
            .withColumn(f"{prefix}_n", F.col(f"{tmp}.n_conditions"))
            .withColumn(f"{prefix}_conds", F.col(f"{tmp}.conds"))
            .drop(tmp))


def with_paths_map(points: DataFrame, payload_col: str = "payload", out: str = "pm",
                   guard: Column | None = None) -> DataFrame:
    """Add the payload's values by place, see :func:`payload.paths_map` (empty for null).

    With ``guard``, only rows where the guard is non-null are parsed; the
    others get an empty map.
    """
    return (points.withColumn("_paths", pl.payload_paths(F.col(payload_col), guard))
            .withColumn(out, pl.paths_map(F.coalesce(F.col("_paths"), F.array().cast(pl.PATHS_TYPE))))
            .drop("_paths"))


def _atom_matches(c: Column, a: Column) -> Column:
    is_num = a["type"].isin(*NUMERIC)
    num = a["json"].try_cast("double")
    match = (F.when(c["vtype"] == "string", (a["type"] == "string") & (a["json"] == c["vjson"]))
             .when(c["vtype"] == "number", is_num & (num == c["vnum"]))
             .when(c["vtype"] == "boolean", (a["type"] == "boolean") & (a["json"] == c["vjson"]))
             .otherwise(F.lit(False)))
    in_range = (is_num
                & (c["gte"].isNull() | (num >= c["gte"]))
                & (c["lte"].isNull() | (num <= c["lte"]))
                & (c["gt"].isNull() | (num > c["gt"]))
                & (c["lt"].isNull() | (num < c["lt"])))
    return F.when(c["op"] == "match", match).otherwise(in_range)


def holds(c: Column, pm: Column) -> Column:
    """True when condition ``c`` holds for the payload map ``pm``; never null."""
    v = pl.value_at(pm, c["key"])
    atoms = F.when(v["type"] == "array", v["elems"]).otherwise(
        F.array(F.struct(v["type"].alias("type"), v["json"].alias("json"))))
    return F.coalesce(F.when(v.isNotNull(), F.exists(atoms, lambda a: _atom_matches(c, a))),
                      F.lit(False))


def passes(conds: Column, pm: Column) -> Column:
    """True when a payload passes all clauses of a parsed filter."""
    must = F.filter(conds, lambda c: c["clause"] == "must")
    must_not = F.filter(conds, lambda c: c["clause"] == "must_not")
    should = F.filter(conds, lambda c: c["clause"] == "should")
    return (F.forall(must, lambda c: holds(c, pm))
            & ~F.exists(must_not, lambda c: holds(c, pm))
            & ((F.size(should) == 0) | F.exists(should, lambda c: holds(c, pm))))


def refusal_reason(reason: Column, n_conditions: Column, is_delete: bool) -> Column:
    """Why a filter is refused, or null; a delete filter also needs a condition."""
    if not is_delete:
        return reason
    return F.when(reason.isNotNull(), reason).when(
        F.coalesce(n_conditions, F.lit(0)) == 0, F.lit("EMPTY_DELETE_FILTER"))


def filter_refusals(requests: DataFrame, edits: DataFrame) -> DataFrame:
    """Search requests and delete edits whose filter is refused, with the reason."""
    r = with_parsed_filter(requests.select("query_id", "filter"))
    r = r.select(F.lit("search").alias("source"), F.col("query_id").alias("ref"),
                 refusal_reason(F.col("f_reason"), F.col("f_n"), False).alias("reason"))
    d = with_parsed_filter(edits.where(F.col("op") == "delete_filter")
                           .select("edit_id", F.col("body").alias("filter")))
    d = d.select(F.lit("delete").alias("source"), F.col("edit_id").alias("ref"),
                 refusal_reason(F.col("f_reason"), F.col("f_n"), True).alias("reason"))
    return r.unionByName(d).where(F.col("reason").isNotNull())
