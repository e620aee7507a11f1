"""Edits of memories and messages: metadata changes, deleted entries and dropped scopes.

The feed is never replayed entry by entry. Entries aren't made by edits, so a
valid delete or drop takes its entries away wherever it stands in the feed.
What the other edits do to an entry's metadata combines in any grouping:

* the latest ``set_metadata`` hides all before it;
* for each key, only the latest merge or deletion counts;
* a merge turns metadata that is no object into one.

So each (entry, key) keeps one change, found by an aggregate that combines
before the shuffle, and an entry meets one change for each key, however often
it was edited.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorbay.functions import ids
from vectorbay.functions import payload as pl
from vectorbay.session import reliable_checkpoint_dir
from vectorbay.sources.published import publish_tables, read_table

ENTRY_KEY = ["workspace", "kind", "name", "entry_id"]
RESERVED_KEYS = {"namespace": ["text"], "thread": ["role", "content", "ts"]}  # metadata keys that edits may not name

REASONS = (
    "UNKNOWN_SCOPE", "INVALID_ID", "UNKNOWN_ENTRY", "WRONG_BODY", "RESERVED_KEY",
)  # why an edit changes nothing, in the order they are checked


def entries(memories: DataFrame, messages: DataFrame) -> DataFrame:
    """Memories and messages as one table: workspace, kind, name, entry_id, metadata."""
    def of(df: DataFrame, kind: str, name: str, entry_id: str) -> DataFrame:
        return df.select("workspace", F.lit(kind).alias("kind"), F.col(name).alias("name"),
                         F.col(entry_id).alias("entry_id"), "metadata")
    return of(memories, "namespace", "namespace", "memory_id").unionByName(
        of(messages, "thread", "thread_name", "message_id"))


def registered_scopes(scopes: DataFrame, threads: DataFrame) -> DataFrame:
    """Names of the registered namespaces and threads: workspace, kind, name."""
    return scopes.where("kind = 'namespace'").select("workspace", "kind", "name").unionByName(
        threads.select("workspace", F.lit("thread").alias("kind"), F.col("thread_name").alias("name"))).distinct()


def _on(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    cond = left["workspace"].eqNullSafe(right["workspace"])
    for c in columns[1:]:
        cond = cond & (left[c] == right[c])
    return cond


def with_refusals(edits: DataFrame, known: DataFrame, scopes: DataFrame) -> DataFrame:
    """Edits with their canonical ``entry_id``, the ``keys`` they name, and the first ``reason`` to refuse them.

    ``known`` holds the entries and ``scopes`` the registered names. An edit
    of an entry that an earlier edit deleted or dropped is refused as unknown,
    and so is a repeated drop.
    """
    e = edits.select("edit_id", "op", "workspace", "kind", "name", ids.canonical_id(F.col("entry_id")).alias("entry_id"),
                     "body", pl.object_entries(F.col("body")).alias("set"), pl.string_list(F.col("body")).alias("listed"))
    first_drop = e.where("op = 'drop_scope'").groupBy("workspace", "kind", "name").agg(F.min("edit_id").alias("dropped"))
    scope = scopes.join(first_drop, _on(scopes, first_drop, ENTRY_KEY[:3]), "left").select(
        *[scopes[c] for c in ENTRY_KEY[:3]], "dropped", F.lit(True).alias("in_scope"))
    first_delete = e.where("op = 'delete_entry'").groupBy(*ENTRY_KEY).agg(F.min("edit_id").alias("deleted"))
    named = known.select(*ENTRY_KEY)
    entry = named.join(first_delete, _on(named, first_delete, ENTRY_KEY), "left").select(
        *[named[c] for c in ENTRY_KEY], "deleted", F.lit(True).alias("in_entries"))
    e = e.join(scope, _on(e, scope, ENTRY_KEY[:3]), "left").select(*[e[c] for c in e.columns], "dropped", "in_scope")
    e = e.join(entry, _on(e, entry, ENTRY_KEY), "left").select(
        *[e[c] for c in e.columns], "deleted", "in_entries")

    op, later = F.col("op"), lambda c: F.coalesce(F.col("edit_id") > F.col(c), F.lit(False))
    keys = F.when(op == "merge_metadata", F.transform("set", lambda x: x["key"])).when(
        op == "delete_metadata_keys", F.col("listed"))
    reserved = F.lit(False)
    for kind, names in RESERVED_KEYS.items():
        reserved = reserved | ((F.col("kind") == kind) & F.arrays_overlap(keys, F.array(*map(F.lit, names))))
    needs_entry = op != "drop_scope"
    needed = F.when(op == "delete_metadata_keys", F.col("listed").isNotNull()).when(
        op.isin("set_metadata", "merge_metadata"), F.col("set").isNotNull()).otherwise(F.lit(True))
    reason = (F.when(F.col("in_scope").isNull() | later("dropped"), F.lit("UNKNOWN_SCOPE"))
              .when(needs_entry & F.col("entry_id").isNull(), F.lit("INVALID_ID"))
              .when(needs_entry & (F.col("in_entries").isNull() | later("deleted")), F.lit("UNKNOWN_ENTRY"))
              .when(~needed, F.lit("WRONG_BODY"))
              .when(F.coalesce(reserved, F.lit(False)), F.lit("RESERVED_KEY")))
    return e.select("edit_id", "op", *ENTRY_KEY, "body", "set", "listed", reason.alias("reason"))


def latest_changes(edits: DataFrame) -> DataFrame:
    """For each entry, ``changes``: the latest whole replacement, merge of any kind, and change of each key."""
    op = F.col("op")

    def change(what: str, key: Column, json: Column) -> Column:
        return F.struct(F.lit(what).alias("what"), key.cast("string").alias("key"), json.cast("string").alias("json"))

    none = F.lit(None)
    made = F.when(op == "set_metadata", F.array(change("set", none, F.col("body")))).when(
        op == "merge_metadata", F.concat(F.array(change("merge", none, none)), F.transform(
            "set", lambda x: change("key", x["key"], x["json"])))).when(
        op == "delete_metadata_keys", F.transform("listed", lambda k: change("key", k, none)))
    each = edits.select("edit_id", *ENTRY_KEY, F.explode(made).alias("c")).select("edit_id", *ENTRY_KEY, "c.*")
    latest = each.groupBy(*ENTRY_KEY, "what", "key").agg(
        F.max(F.struct("edit_id", "json")).alias("last"))
    return latest.groupBy(*ENTRY_KEY).agg(F.collect_list(F.struct(
        "what", "key", F.col("last.edit_id").alias("seq"), F.col("last.json").alias("json"))).alias("changes"))


@dataclass
class EditedScopes:
    """What an edit feed leaves behind."""

    entries: DataFrame  # remaining entries with their metadata
    refused: DataFrame  # edits that changed nothing, with the reason
    dropped: DataFrame  # scopes that are gone: workspace, kind, name


def apply_scope_edits(known: DataFrame, edits: DataFrame, scopes: DataFrame) -> EditedScopes:
    """The state of the entries ``known`` after all ``edits``, as if applied in edit_id order.

    Metadata that no edit changes keeps its text; an edited one is compact
    JSON. See :func:`with_refusals` for what is refused.
    """
    reliable_checkpoint_dir(edits.sparkSession)
    judged = with_refusals(edits, known, scopes).checkpoint()
    valid = judged.where("reason is null")
    dropped = valid.where("op = 'drop_scope'").select(*ENTRY_KEY[:3])
    deleted = valid.where("op = 'delete_entry'").select(*ENTRY_KEY)
    kept = known.join(dropped, _on(known, dropped, ENTRY_KEY[:3]), "left_anti")
    kept = kept.join(deleted, _on(kept, deleted, ENTRY_KEY), "left_anti")
    changes = latest_changes(valid)
    after = kept.join(changes, _on(kept, changes, ENTRY_KEY), "left").select(
        *[kept[c] for c in ENTRY_KEY], F.when(F.col("changes").isNull(), F.col("metadata")).otherwise(
            pl.changed_object(F.col("metadata"), F.col("changes"))).alias("metadata"))
    return EditedScopes(after, judged.where("reason is not null").select("edit_id", "op", "reason"), dropped)


def _without(registry: DataFrame, dropped: DataFrame, name: str = "name") -> DataFrame:
    return registry.join(dropped, registry["workspace"].eqNullSafe(dropped["workspace"])
                         & (registry[name] == dropped["name"]), "left_anti")


def publish_edited_scopes(memories: DataFrame, messages: DataFrame, scopes: DataFrame, threads: DataFrame,
                          edits: DataFrame, folder: str) -> DataFrame:
    """Apply ``edits`` and publish the new state under ``folder``; returns the remaining entries.

    The tables are ``entries``, ``memories``, ``messages``, the registries
    ``scopes`` and ``threads`` without dropped scopes, and ``refused_edits``.
    """
    spark = edits.sparkSession
    state = apply_scope_edits(entries(memories, messages), edits, registered_scopes(scopes, threads))
    left = state.entries.checkpoint()

    def edited(table: DataFrame, kind: str, name: str, entry_id: str) -> DataFrame:
        rows = left.where(F.col("kind") == kind).select(
            F.col("workspace").alias("_ws"), F.col("name").alias("_name"), F.col("entry_id").alias("_id"), "metadata")
        same = (F.col("workspace").eqNullSafe(F.col("_ws")) & (F.col(name) == F.col("_name"))
                & (F.col(entry_id) == F.col("_id")))
        return table.drop("metadata").join(rows, same).select(*table.columns)

    gone = state.dropped
    namespaces = _without(scopes.where("kind = 'namespace'"), gone.where("kind = 'namespace'"))
    publish_tables({
        "entries": left,
        "memories": edited(memories, "namespace", "namespace", "memory_id"),
        "messages": edited(messages, "thread", "thread_name", "message_id"),
        "scopes": scopes.where("kind != 'namespace'").unionByName(namespaces),
        "threads": _without(threads, gone.where("kind = 'thread'"), "thread_name"),
        "refused_edits": state.refused,
    }, folder)
    return read_table(spark, folder, "entries")


def publish_without_namespaces(memories: DataFrame, scopes: DataFrame, edits: DataFrame, folder: str) -> DataFrame:
    """Drop the namespaces that ``drop_scope`` edits name; returns the remaining memories.

    Publishes ``memories``, the registry ``scopes`` and ``drops``, which tells
    for each drop whether its namespace was registered. Names compare exactly.
    """
    named = edits.where("op = 'drop_scope' and kind = 'namespace'").select("edit_id", "workspace", "name")
    drops = named.select("workspace", "name").distinct()
    namespaces = scopes.where("kind = 'namespace'")
    there = namespaces.select("workspace", "name", F.lit(True).alias("there")).distinct()
    told = named.join(there, named["workspace"].eqNullSafe(there["workspace"]) & (named["name"] == there["name"]), "left").select(
        "edit_id", named["workspace"], named["name"], F.coalesce("there", F.lit(False)).alias("existed"))
    publish_tables({
        "memories": _without(memories, drops, "namespace"),
        "scopes": scopes.where("kind != 'namespace'").unionByName(_without(namespaces, drops)),
        "drops": told,
    }, folder)
    return read_table(edits.sparkSession, folder, "memories")
