"""Arrow-batched Spark functions over JSON payload text.

Each function takes and returns Spark Columns. The work per value is done by
the helpers in :mod:`vectorbay.functions.jsontext`; Spark partitions the
rows, and everything around these calls (joins, grouping, ranking) stays in
the JVM.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vectorbay.functions import jsontext as jt

ELEM_TYPE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("json", T.StringType()),
])

PATH_TYPE = T.StructType([
    T.StructField("place", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("first", T.BooleanType()),
    T.StructField("type", T.StringType()),
    T.StructField("json", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("elems", T.ArrayType(ELEM_TYPE)),
])

PATHS_TYPE = T.ArrayType(PATH_TYPE)


def _paths_one(text):
    ok, value = jt.try_load(text)
    if not ok or not isinstance(value, dict):
        return None
    return jt.flatten(value)


@F.pandas_udf(PATHS_TYPE)
def _paths_udf(s: pd.Series) -> pd.Series:
    return s.map(_paths_one)


@F.pandas_udf(PATHS_TYPE)
def _guarded_paths_udf(s: pd.Series, guard: pd.Series) -> pd.Series:
    return pd.Series([_paths_one(t) if g is not None else None for t, g in zip(s, guard)],
                     index=s.index, dtype=object)


def payload_paths(col: Column, guard: Column | None = None) -> Column:
    """All paths of a JSON object as ``array<struct<place, path, first, type, json, text, elems>>``.

    ``place`` and ``first`` are those of :func:`jsontext.flatten`.
    ``json`` is the compact JSON text of the value, ``text`` the plain value
    of a string (null for other types) and ``elems`` the type and JSON text
    of each element of an array.

    Null when the text is null, is not JSON or is not an object, and, when
    ``guard`` is given, where the guard is null. A guard taken from the other
    side of a join keeps the parse above that join, so only joined rows are
    parsed.
    """
    return _paths_udf(col) if guard is None else _guarded_paths_udf(F.when(guard.isNotNull(), col), guard)


SHAPE_TYPE = T.ArrayType(T.StructType([
    *(f for f in PATH_TYPE.fields if f.name in ("place", "path", "first", "type")),
    T.StructField("elem_types", T.ArrayType(T.StringType())),
]))


def _shape_one(text):
    ok, value = jt.try_load(text)
    return jt.shape(value) if ok and isinstance(value, dict) else None


@F.pandas_udf(SHAPE_TYPE)
def _shape_udf(s: pd.Series) -> pd.Series:
    return s.map(_shape_one)


def payload_shape(payload: Column) -> Column:
    """:func:`payload_paths` without the values: ``array<struct<place, path, first, type, elem_types>>``."""
    return _shape_udf(payload)


def types_by_path(payload: Column) -> Column:
    """``array<struct<path, type, ...>>`` with one entry for each path of a payload."""
    return F.filter(payload_shape(payload), lambda p: p["first"])


def paths_map(paths: Column) -> Column:
    """The entries of :func:`payload_paths` as a map from place to entry."""
    return F.map_from_entries(
        F.transform(paths, lambda p: F.struct(p["place"].alias("key"), p.alias("value")))
    )


def value_at(pm: Column, key: Column) -> Column:
    """The entry of a :func:`paths_map` at a dotted key, which follows nested objects; null if absent."""
    return F.element_at(pm, F.translate(key, ".", jt.PLACE_SEPARATOR))


def string_at(payload: Column, key: str) -> Column:
    """The string at a dotted key of a payload; null if the key is absent or holds no string.

    Reads the one value and lists no paths, which :func:`payload_paths` does.
    """
    def one(text):
        value = jt.value_at(jt.try_load(text)[1], key)
        return value if type(value) is str else None

    @F.pandas_udf(T.StringType())
    def found(s: pd.Series) -> pd.Series:
        return pd.Series([one(t) for t in s], dtype=object)

    return found(payload)


def _kind_one(text):
    ok, value = jt.try_load(text)
    return jt.type_name(value) if ok else None


@F.pandas_udf(T.StringType())
def _kind_udf(s: pd.Series) -> pd.Series:
    return s.map(_kind_one)


def json_kind(col: Column) -> Column:
    """Type name of a whole JSON text; null when null or not valid JSON."""
    return _kind_udf(col)


def _compact_one(text):
    ok, value = jt.try_load(text)
    return jt.dump(value) if ok else None


@F.pandas_udf(T.StringType())
def _compact_udf(s: pd.Series) -> pd.Series:
    return s.map(_compact_one)


def compact_json(col: Column) -> Column:
    """Compact JSON text: no spaces, key order kept, non-ASCII unescaped, numbers as sent."""
    return _compact_udf(col)


def _redact_one(text):
    if text is None:
        return None
    try:
        return jt.dump(jt.redacted(text))
    except (ValueError, RecursionError):
        return text


@F.pandas_udf(T.StringType())
def _redact_udf(s: pd.Series) -> pd.Series:
    return s.map(_redact_one)


def redact_json(col: Column) -> Column:
    """Copy of a JSON text with secret-looking keys masked and long strings cut."""
    return _redact_udf(col)


EDIT_TYPE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType()),
])


def _apply_one(text, edits):
    if edits is None or len(edits) == 0:
        return text
    ok, value = jt.try_load(text)
    payload = value if ok else None
    for e in sorted(edits, key=lambda r: r["seq"]):
        bok, body = jt.try_load(e["body"])
        if bok:
            payload = jt.apply_edit(payload, e["op"], e["path"], body)
    return None if payload is None else jt.dump(payload)


@F.pandas_udf(T.StringType())
def _apply_udf(text: pd.Series, edits: pd.Series) -> pd.Series:
    return pd.Series([_apply_one(t, e) for t, e in zip(text, edits)], dtype=object)


def apply_edits(payload: Column, edits: Column) -> Column:
    """Apply an ``array<struct<seq, op, path, body>>`` of edits, in ``seq`` order, to a payload."""
    return _apply_udf(payload, edits)


# ------------------------------------------------------------ filters

COND_TYPE = T.StructType([
    T.StructField("clause", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("vtype", T.StringType()),
    T.StructField("vjson", T.StringType()),
    T.StructField("vnum", T.DoubleType()),
    T.StructField("gte", T.DoubleType()),
    T.StructField("lte", T.DoubleType()),
    T.StructField("gt", T.DoubleType()),
    T.StructField("lt", T.DoubleType()),
])

FILTER_TYPE = T.StructType([
    T.StructField("reason", T.StringType()),
    T.StructField("n_conditions", T.IntegerType()),
    T.StructField("conds", T.ArrayType(COND_TYPE)),
])

CLAUSES = ("must", "must_not", "should")  # the only clause names a filter may use
RANGE_BOUNDS = ("gte", "lte", "gt", "lt")  # the only bounds a range condition may use


def _number(v):
    if isinstance(v, jt.Num):
        try:
            return float(v)
        except ValueError:
            return None
    return None


def _condition(clause, c):
    if not isinstance(c, dict) or not isinstance(c.get("key"), str):
        return None
    names = set(c)
    if names == {"key", "match"}:
        m = c["match"]
        if not isinstance(m, dict) or set(m) != {"value"}:
            return None
        v = m["value"]
        t = jt.type_name(v)
        num = _number(v)
        if t in ("integer", "float"):
            t = "number"
        return {"clause": clause, "key": c["key"], "op": "match", "vtype": t,
                "vjson": jt.dump(v), "vnum": num,
                "gte": None, "lte": None, "gt": None, "lt": None}
    if names == {"key", "range"}:
        r = c["range"]
        if not isinstance(r, dict) or not set(r) <= set(RANGE_BOUNDS):
            return None
        bounds = {}
        for b in RANGE_BOUNDS:
            if b in r:
                num = _number(r[b])
                if num is None:
                    return None
                bounds[b] = num
            else:
                bounds[b] = None
        return {"clause": clause, "key": c["key"], "op": "range", "vtype": None,
                "vjson": None, "vnum": None, **bounds}
    return None


def parse_filter_text(text):
    """Check a filter and list its conditions.

    Returns ``{"reason", "n_conditions", "conds"}``; ``reason`` is null for a
    usable filter and otherwise the first problem found.
    """
    if text is None:
        return {"reason": None, "n_conditions": 0, "conds": []}
    ok, f = jt.try_load(text)
    if not ok or not isinstance(f, dict):
        return {"reason": "NOT_JSON_OBJECT", "n_conditions": None, "conds": None}
    for name in f:
        if name not in CLAUSES:
            return {"reason": "UNKNOWN_CLAUSE", "n_conditions": None, "conds": None}
    for name in CLAUSES:
        if name in f and f[name] is not None and not isinstance(f[name], list):
            return {"reason": "NOT_A_LIST", "n_conditions": None, "conds": None}
    conds = []
    for name in CLAUSES:
        for c in f.get(name) or []:
            parsed = _condition(name, c)
            if parsed is None:
                return {"reason": "UNKNOWN_CONDITION", "n_conditions": None, "conds": None}
            conds.append(parsed)
    return {"reason": None, "n_conditions": len(conds), "conds": conds}


@F.pandas_udf(FILTER_TYPE)
def _filter_udf(s: pd.Series) -> pd.DataFrame:
    rows = [parse_filter_text(t) for t in s]
    return pd.DataFrame({
        "reason": [r["reason"] for r in rows],
        "n_conditions": pd.array([r["n_conditions"] for r in rows], dtype="Int32"),
        "conds": [r["conds"] for r in rows],
    })


def parse_filter(col: Column) -> Column:
    """``struct<reason, n_conditions, conds>`` for a filter JSON text."""
    return _filter_udf(col)


# ------------------------------------------------------------- schemas

FIELD_TYPE = T.StructType([
    T.StructField("ord", T.IntegerType()),
    T.StructField("place", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("parent", T.StringType()),
    T.StructField("top", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("required", T.BooleanType()),
    T.StructField("element_type", T.StringType()),
])


def schema_fields_of(text):
    """Declared fields of a payload schema in depth-first schema order.

    Children are listed only under parents declared as objects, since only
    those are descended into when a payload is checked. ``parent`` is the
    place of the object around a field, null at the top.
    """
    ok, s = jt.try_load(text)
    if not ok or not isinstance(s, dict) or not isinstance(s.get("fields"), dict):
        return None
    out = []

    def walk(fields, pre, parent, top):
        above = "" if parent is None else parent + jt.PLACE_SEPARATOR
        for name, fd in fields.items():
            if not isinstance(fd, dict):
                continue
            path = pre + name
            t = fd.get("type")
            et = fd.get("element_type")
            out.append({
                "ord": len(out), "place": above + name, "path": path, "parent": parent, "top": top or name,
                "type": t if isinstance(t, str) else None,
                "required": fd.get("required") is True,
                "element_type": et if isinstance(et, str) else None,
            })
            sub = fd.get("fields")
            if t == "object" and isinstance(sub, dict) and sub:
                walk(sub, path + ".", above + name, top or name)

    walk(s["fields"], "", None, None)
    return out


@F.pandas_udf(T.ArrayType(FIELD_TYPE))
def _schema_udf(s: pd.Series) -> pd.Series:
    return s.map(schema_fields_of)


def schema_fields(col: Column) -> Column:
    """Declared fields of a payload-schema JSON text, depth first."""
    return _schema_udf(col)


VIOLATIONS_TYPE = T.ArrayType(T.StructType([
    *(T.StructField(name, T.StringType()) for name in ("field", "code", "expected", "actual")),
    *(T.StructField(name, T.IntegerType()) for name in ("ord", "idx")),
]))

_known_fields = lru_cache(maxsize=1024)(schema_fields_of)  # many payloads share one schema


def violations_of(text, schema) -> list[tuple]:
    """Violations of one payload, as :func:`schema_violations` lists them."""
    fields = _known_fields(schema)
    ok, payload = (True, {}) if text is None else jt.try_load(text)
    if not fields or not ok or not isinstance(payload, dict):
        return []
    values, absent, out = jt.places(payload), (None, None), []
    for f in fields:
        if f["parent"] is not None and not isinstance(values.get(f["parent"], absent)[1], dict):
            continue
        value = values.get(f["place"], absent)[1]
        if value is None:
            if f["required"]:
                out.append((f["path"], "REQUIRED_FIELD_MISSING", "required", None, f["ord"], -1))
            continue
        actual = jt.type_name(value)
        if f["type"] is not None and actual != f["type"]:
            out.append((f["path"], "TYPE_MISMATCH", f["type"], actual, f["ord"], -1))
        elif f["type"] == "array" and f["element_type"] is not None:
            out.extend((f"{f['path']}[{i}]", "ARRAY_ELEMENT_TYPE_MISMATCH", f["element_type"], t, f["ord"], i)
                       for i, t in enumerate(map(jt.type_name, value)) if t != f["element_type"])
    return out


@F.pandas_udf(VIOLATIONS_TYPE)
def _violations_udf(payload: pd.Series, schema: pd.Series) -> pd.Series:
    return pd.Series([[] if s is None else violations_of(t, s) for t, s in zip(payload, schema)], index=payload.index, dtype=object)


_violations_once = _violations_udf.asNondeterministic()  # else a filter on the result checks every payload a second time


def schema_violations(payload: Column, schema: Column) -> Column:
    """All violations of a payload's declared schema, in schema order, depth first.

    A null payload is checked as ``{}``; text that is not a JSON object is
    not checked here (ingest refuses it for that reason). Undeclared keys
    always pass, and so does everything where ``schema`` is null.
    """
    return _violations_once(F.when(schema.isNotNull(), payload), schema)


# --------------------------------------------------------------- edits

ENTRY_TYPE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("json", T.StringType()),
])


def _entries_one(text):
    ok, value = jt.try_load(text)
    if not ok or not isinstance(value, dict):
        return None
    return [{"key": k, "json": jt.dump(v)} for k, v in value.items()]


@F.pandas_udf(T.ArrayType(ENTRY_TYPE))
def _entries_udf(s: pd.Series) -> pd.Series:
    return s.map(_entries_one)


def object_entries(col: Column) -> Column:
    """Top-level ``(key, json)`` entries of a JSON object; null when not an object."""
    return _entries_udf(col)


def _string_list_one(text):
    ok, value = jt.try_load(text)
    if not ok or not isinstance(value, list):
        return None
    return [v for v in value if isinstance(v, str) and not isinstance(v, jt.Num)]


@F.pandas_udf(T.ArrayType(T.StringType()))
def _string_list_udf(s: pd.Series) -> pd.Series:
    return s.map(_string_list_one)


def string_list(col: Column) -> Column:
    """The string elements of a JSON list; null when the text is not a list."""
    return _string_list_udf(col)


def _loaded_entries(entries):
    out = {}
    for e in ([] if entries is None else entries):
        ok, v = jt.try_load(e["json"])
        if ok:
            out[e["key"]] = v
    return out


def _merge_entries_one(text, entries, under):
    ok, value = jt.try_load(text)
    base = value if ok and isinstance(value, dict) else {}
    patch = _loaded_entries(entries)
    if under is None:
        return jt.dump(jt.merge_into(base, patch))
    inner = base.get(under)
    inner = inner if isinstance(inner, dict) else {}
    out = dict(base)
    out[under] = jt.merge_into(inner, patch)
    return jt.dump(out)


@F.pandas_udf(T.StringType())
def _merge_top_udf(text: pd.Series, entries: pd.Series) -> pd.Series:
    return pd.Series([_merge_entries_one(t, e, None) for t, e in zip(text, entries)], dtype=object)


@F.pandas_udf(T.StringType())
def _merge_meta_udf(text: pd.Series, entries: pd.Series) -> pd.Series:
    return pd.Series([_merge_entries_one(t, e, "metadata") for t, e in zip(text, entries)],
                     dtype=object)


def merge_entries(payload: Column, entries: Column, under_metadata: bool = False) -> Column:
    """Shallow-merge ``(key, json)`` entries into a payload, or into its ``metadata`` object.

    A null or non-object payload counts as ``{}``; under ``metadata`` a
    missing or non-object metadata becomes ``{}`` before the merge.
    """
    return (_merge_meta_udf if under_metadata else _merge_top_udf)(payload, entries)


def _delete_keys_one(text, keys, under):
    if keys is None or len(keys) == 0:
        return text
    ok, value = jt.try_load(text)
    if not ok or not isinstance(value, dict):
        return text
    if under is None:
        out = value
        for k in keys:
            out = jt.delete_at(out, k.split("."))
        return jt.dump(out)
    inner = value.get(under)
    if not isinstance(inner, dict):
        return text
    inner = {k: v for k, v in inner.items() if k not in set(keys)}
    out = dict(value)
    out[under] = inner
    return jt.dump(out)


@F.pandas_udf(T.StringType())
def _delete_top_udf(text: pd.Series, keys: pd.Series) -> pd.Series:
    return pd.Series([_delete_keys_one(t, k, None) for t, k in zip(text, keys)], dtype=object)


@F.pandas_udf(T.StringType())
def _delete_meta_udf(text: pd.Series, keys: pd.Series) -> pd.Series:
    return pd.Series([_delete_keys_one(t, k, "metadata") for t, k in zip(text, keys)],
                     dtype=object)


def delete_keys(payload: Column, keys: Column, under_metadata: bool = False) -> Column:
    """Remove keys (dotted = nested) from a payload, or plain keys from its ``metadata``."""
    return (_delete_meta_udf if under_metadata else _delete_top_udf)(payload, keys)


FOLD_EDIT_TYPE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType()),
])

FIRST, LAST = -2 ** 63, 2 ** 63 - 1  # bounds of a payload that holds from the start or until the end

VERSIONS_TYPE = T.ArrayType(T.StructType([
    T.StructField("since", T.LongType()),
    T.StructField("until", T.LongType()),
    T.StructField("payload", T.StringType()),
]))


def _versions_one(text, edits):
    if edits is None:
        return None
    ok, value = jt.try_load(text)
    payload = value if ok else None
    since, out = FIRST, []
    for e in sorted(edits, key=lambda r: r["seq"]):
        if e["op"] == "delete_points":
            return [*out, {"since": since, "until": e["seq"], "payload": text}]
        ok, body = jt.try_load(e["body"])
        if ok:
            out.append({"since": since, "until": e["seq"], "payload": text})
            payload = jt.apply_edit(payload, e["op"], e["path"], body)
            since, text = e["seq"], None if payload is None else jt.dump(payload)
    return [*out, {"since": since, "until": LAST, "payload": text}]


@F.pandas_udf(VERSIONS_TYPE)
def _versions_udf(text: pd.Series, edits: pd.Series) -> pd.Series:
    return pd.Series([_versions_one(t, e) for t, e in zip(text, edits)], dtype=object)


def payload_versions(payload: Column, edits: Column) -> Column:
    """Payloads that a point holds one after another: ``array<struct<since, until, payload>>``.

    ``edits`` are those that name the point; ``since`` and ``until`` are their
    numbers. The last payload holds until :data:`LAST`, unless the point is
    deleted by then. Null without a list of edits.
    """
    return _versions_udf(payload, edits)


def _changed_object_one(text, changes):
    if changes is None:
        return text
    last = {c["what"]: c for c in changes if c["what"] != "key"}
    start = last["set"]["seq"] if "set" in last else -1
    ok, value = jt.try_load(last["set"]["json"] if "set" in last else text)
    if "merge" in last and last["merge"]["seq"] > start and not isinstance(value, dict):
        value = {}
    if not isinstance(value, dict):
        return text
    for c in changes:
        if c["what"] == "key" and c["seq"] > start:
            if c["json"] is None:
                value.pop(c["key"], None)
            else:
                value[c["key"]] = jt.load(c["json"])
    return jt.dump(value)


@F.pandas_udf(T.StringType())
def _changed_object_udf(text: pd.Series, changes: pd.Series) -> pd.Series:
    return pd.Series([_changed_object_one(t, c) for t, c in zip(text, changes)], dtype=object)


def changed_object(text: Column, changes: Column) -> Column:
    """A JSON object after the latest change of each kind: ``array<struct<what, key, seq, json>>``.

    ``set`` replaces the whole object and hides changes with a lower ``seq``;
    ``key`` sets one key, or removes it where ``json`` is null; ``merge`` only
    says that keys were merged, which makes an object of any other value. With
    none of these to act on, the text stays as it is.
    """
    return _changed_object_udf(text, changes)


def _comparable_one(text):
    ok, value = jt.try_load(text)
    return jt.comparable(value) if ok else text


@F.pandas_udf(T.StringType())
def _comparable_udf(s: pd.Series) -> pd.Series:
    return s.map(_comparable_one)


def comparable_json(col: Column) -> Column:
    """The same text for equal JSON values, whatever their key order and spacing; null stays null."""
    return _comparable_udf(col)


def _nested_schema_one(fields):
    root = {"type": "object"}
    objects = {(): root}
    for f in sorted(fields, key=lambda f: f["place"].split(jt.PLACE_SEPARATOR)):  # objects before what they hold
        *above, name = f["place"].split(jt.PLACE_SEPARATOR)
        if tuple(above) not in objects:
            continue  # what is around it is mostly no object
        spec = {"type": f["type"], "required": bool(f["required"])}
        if f["element_type"] is not None:
            spec["element_type"] = f["element_type"]
        objects[tuple(above)].setdefault("fields", {})[name] = spec
        if f["type"] == "object":
            objects[*above, name] = spec
    return jt.dump({"fields": root.get("fields", {})})


@F.pandas_udf(T.StringType())
def _nested_schema_udf(s: pd.Series) -> pd.Series:
    return s.map(_nested_schema_one)


def nested_schema(fields: Column) -> Column:
    """A payload schema as JSON text from ``array<struct<place, type, required, element_type>>``."""
    return _nested_schema_udf(fields)
