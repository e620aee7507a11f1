"""Jobs over a data folder: each reads the tables it needs and returns one DataFrame.

Every function here takes ``(spark, data_dir)`` and reads the service's
tables under ``data_dir`` (see :mod:`vectorbay.sources.tables`). Parameters
that a job accepts beyond those two have defaults and are keyword-only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorbay.functions import ids
from vectorbay.operators import (approximate, block_search, bulk_load, changes, edits, export, filter_matrix, filters,
                                 id_pages, ingest, memory, reads, schema, scope_edits, search, similar, stored_index,
                                 threads, usage, validation)
from vectorbay.operators import thread_search as similar_messages
from vectorbay.session import reliable_checkpoint_dir
from vectorbay.sources.published import publish_tables, read_table
from vectorbay.sources.tables import read
from vectorbay.streaming.common import work_folder


def _writes(spark, data_dir):
    return read(spark, data_dir, "point_writes")


def _scopes(spark, data_dir):
    return read(spark, data_dir, "scopes")


# ------------------------------------------------------------- ingest

def collection_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current points of every collection after the whole upsert feed."""
    return ingest.collection_upsert(_writes(spark, data_dir), _scopes(spark, data_dir))


def upsert_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused upsert rows, one reason each."""
    return ingest.upsert_quarantine(_writes(spark, data_dir), _scopes(spark, data_dir))


def upsert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved and failed rows per upsert batch."""
    return ingest.upsert_report(_writes(spark, data_dir), _scopes(spark, data_dir))


def collection_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily new and rewritten points per collection."""
    return ingest.collection_growth(_writes(spark, data_dir), _scopes(spark, data_dir))


# --------------------------------------------------------- validation

def validate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind and canonical spelling of every raw point id."""
    return validation.validate_ids(_writes(spark, data_dir))


def validate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rows with a missing, empty, non-finite or wrong-length vector."""
    return validation.validate_vectors(_writes(spark, data_dir), _scopes(spark, data_dir))


def payload_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type of every payload value at every path."""
    return validation.payload_types(_writes(spark, data_dir))


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema violations of each write row."""
    return validation.validate_payloads(_writes(spark, data_dir), _scopes(spark, data_dir))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per failing write row, all its violations in schema order."""
    return validation.validation_report(_writes(spark, data_dir), _scopes(spark, data_dir))


def schema_enforce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforcement outcome per batch and collection."""
    return validation.schema_enforce(_writes(spark, data_dir), _scopes(spark, data_dir))


def uuid_spelling_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """UUIDs written under several spellings in one collection."""
    return validation.uuid_spelling_conflicts(_writes(spark, data_dir))


# ------------------------------------------------------------- points

def _points(spark, data_dir):
    return ingest.collection_upsert(_writes(spark, data_dir), _scopes(spark, data_dir))


def _requests(spark, data_dir):
    return read(spark, data_dir, "search_requests")


def _edits(spark, data_dir):
    return read(spark, data_dir, "point_edits")


def filter_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and delete edits whose filter is refused, with the reason."""
    return filters.filter_refusals(_requests(spark, data_dir), _edits(spark, data_dir))


def filter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point ids matching each request's filter."""
    return reads.filter_points(_requests(spark, data_dir), _points(spark, data_dir),
                               _scopes(spark, data_dir))


def count_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points in each request's scope, overall and passing its filter."""
    return reads.count_points(_requests(spark, data_dir), _points(spark, data_dir),
                              _scopes(spark, data_dir))


def search_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits of every exact search request."""
    return block_search.search_exact(_requests(spark, data_dir), _points(spark, data_dir),
                               _scopes(spark, data_dir))


def search_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four scores for the top hits of each exact request."""
    return block_search.search_metrics(_requests(spark, data_dir), _points(spark, data_dir),
                                       _scopes(spark, data_dir))


def knn_join_keyed(spark: SparkSession, data_dir: str, *, key: str = "category",
                   k: int = 5) -> DataFrame:
    """Best hits per category for each exact request."""
    return block_search.knn_join_keyed(_requests(spark, data_dir), _points(spark, data_dir),
                                       _scopes(spark, data_dir), key=key, k=k)


def request_vector_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each search request can or cannot be answered."""
    return search.request_vector_audit(_requests(spark, data_dir), _scopes(spark, data_dir))


def scan_points(spark: SparkSession, data_dir: str, *, workspace: str | None = None,
                collection: str = "product_catalog", filter_text: str | None = None,
                with_payload: bool = True, with_vectors: bool = False) -> DataFrame:
    """Matching current points of one collection."""
    return reads.scan_points(_points(spark, data_dir), workspace, collection, filter_text,
                             with_payload, with_vectors)


def scroll_page(spark: SparkSession, data_dir: str, *, workspace: str | None = None,
                collection: str = "product_catalog", filter_text: str | None = None,
                page_size: int = 10) -> DataFrame:
    """One collection's matching points in id order, paged, with cursors."""
    return reads.scroll_page(_points(spark, data_dir), workspace, collection, filter_text,
                             page_size)


def project_points(spark: SparkSession, data_dir: str, *, with_payload: bool = True,
                   with_vectors: bool = False) -> DataFrame:
    """Chosen parts of every current point."""
    return reads.project_points(_points(spark, data_dir), with_payload, with_vectors)


def workspace_scan(spark: SparkSession, data_dir: str, *,
                   workspace: str | None = None) -> DataFrame:
    """Current points of one workspace (default: the default workspace)."""
    return reads.workspace_scan(_points(spark, data_dir), workspace)


def retrieve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current point named by each point edit."""
    return reads.retrieve_points(_edits(spark, data_dir), _points(spark, data_dir))


def count_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated current points per collection."""
    return reads.count_estimate(ingest.accepted_rows(_writes(spark, data_dir),
                                                     _scopes(spark, data_dir)))


def count_by_field(spark: SparkSession, data_dir: str, *, key: str = "category") -> DataFrame:
    """Current points per value of a payload key."""
    return reads.count_by_field(_points(spark, data_dir), key)


def collection_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised scope registry."""
    return reads.collection_lifecycle(_scopes(spark, data_dir))


def collection_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Config and point count of every collection."""
    return reads.collection_describe(_scopes(spark, data_dir), _points(spark, data_dir))


def point_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wire-size audit per collection."""
    return reads.point_sizes(_points(spark, data_dir))


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points sharing an identical vector within a collection."""
    return reads.duplicate_vectors(_points(spark, data_dir))


def redact_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-safe copy of current payloads."""
    return reads.redact_payloads(_points(spark, data_dir))


# -------------------------------------------------------------- edits

_KEY = ["workspace", "collection", "point_id"]


def set_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current points after the ``set_payload`` edits (top-level merge)."""
    return edits.set_payload(_points(spark, data_dir), _edits(spark, data_dir))


def set_payload_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current points after the ``set_payload_nested`` edits (merge at a dotted path)."""
    return edits.set_payload_nested(_points(spark, data_dir), _edits(spark, data_dir))


def overwrite_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current points after the ``overwrite_payload`` edits."""
    return edits.overwrite_payload(_points(spark, data_dir), _edits(spark, data_dir))


def delete_payload_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current points after the ``delete_payload`` edits."""
    return edits.delete_payload_keys(_points(spark, data_dir), _edits(spark, data_dir))


def merge_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current points after the ``merge_metadata`` edits."""
    return edits.merge_metadata(_points(spark, data_dir), _edits(spark, data_dir))


def delete_metadata_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current points after the ``delete_metadata_keys`` edits."""
    return edits.delete_metadata_keys(_points(spark, data_dir), _edits(spark, data_dir))


def delete_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the points left after the ``delete_points`` edits."""
    return edits.delete_by_ids(_points(spark, data_dir), _edits(spark, data_dir)).select(*_KEY)


def delete_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the points left after the ``delete_filter`` edits."""
    return edits.delete_by_filter(_points(spark, data_dir), _edits(spark, data_dir)).select(*_KEY)


def edit_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata edits that must fail."""
    return edits.edit_errors(_points(spark, data_dir), _edits(spark, data_dir))


def collection_apply_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collection state after the whole edit feed in order."""
    return edits.apply_edit_feed(_points(spark, data_dir), _edits(spark, data_dir))


# ------------------------------------------------------------- memory

def _memories(spark, data_dir):
    return memory.memory_ingest(read(spark, data_dir, "memory_writes"), _scopes(spark, data_dir))


def _messages(spark, data_dir, fill_ts=False):
    return threads.thread_ingest(read(spark, data_dir, "message_writes"),
                                 read(spark, data_dir, "threads"), fill_ts=fill_ts)


def memory_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The memories table of every namespace."""
    return _memories(spark, data_dir)


def memory_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused memory writes, one reason each."""
    return memory.memory_quarantine(read(spark, data_dir, "memory_writes"), _scopes(spark, data_dir))


def scope_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memories per namespace and metadata kind."""
    return memory.scope_read(_memories(spark, data_dir))


def memory_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts repeated by several memories of a namespace."""
    return memory.memory_duplicates(_memories(spark, data_dir))


def memory_metadata_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memory writes using the reserved metadata key."""
    return memory.memory_metadata_errors(read(spark, data_dir, "memory_writes"))


def scope_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits of the search requests on memory namespaces."""
    return memory.scope_search(_requests(spark, data_dir), _memories(spark, data_dir),
                               _scopes(spark, data_dir))


def inexact_memory_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each inexact request on a memory namespace is answered, and its number of hits."""
    return memory.inexact_request_hits(_requests(spark, data_dir), _memories(spark, data_dir),
                                       _scopes(spark, data_dir))


def knn_join(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """The k nearest other memories of every memory."""
    return memory.knn_join(_memories(spark, data_dir), k)


# ------------------------------------------------------------ threads

def thread_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages table of every thread."""
    return _messages(spark, data_dir, fill_ts=True)


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused message writes, one reason each."""
    return threads.message_quarantine(read(spark, data_dir, "message_writes"),
                                      read(spark, data_dir, "threads"))


def thread_history(spark: SparkSession, data_dir: str, *, limit: int = 50,
                   order: str = "asc") -> DataFrame:
    """First (or last) ``limit`` messages of every thread."""
    return threads.thread_history(_messages(spark, data_dir), limit, order)


def thread_history_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every thread's whole history with positions."""
    return threads.thread_history_full(_messages(spark, data_dir))


def thread_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and time span of every thread."""
    return threads.thread_summary(_messages(spark, data_dir), read(spark, data_dir, "threads"))


def thread_search(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """The k most similar earlier messages of the thread for every message of a user."""
    return similar_messages.thread_search(read(spark, data_dir, "message_writes"),
                                          read(spark, data_dir, "threads"), k)


def scope_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """All namespaces and threads with their sizes."""
    return threads.scope_inventory(_scopes(spark, data_dir), read(spark, data_dir, "threads"),
                                   _memories(spark, data_dir), _messages(spark, data_dir))


# -------------------------------------------------------------- usage

def _log(spark, data_dir):
    return read(spark, data_dir, "request_log")


def daily_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage ledger per tenant, endpoint and day."""
    return usage.daily_requests(_log(spark, data_dir))


def late_request_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late the request log arrives, per hour."""
    return usage.late_request_audit(_log(spark, data_dir))


def request_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak sliding-minute requests and over-cap windows per tenant and day."""
    return usage.request_rate_report(_log(spark, data_dir), read(spark, data_dir, "tenants"))


def usage_stats(spark: SparkSession, data_dir: str, *, month: str | None = None) -> DataFrame:
    """Per tenant usage against the plan limits."""
    return usage.usage_stats(read(spark, data_dir, "tenants"), _scopes(spark, data_dir),
                             _points(spark, data_dir), _log(spark, data_dir), month)


# ------------------------------------------------------------- schema

def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence and type shares of every payload path per collection."""
    return schema.schema_profile(_points(spark, data_dir))


def schema_suggest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A suggested payload schema per collection."""
    return schema.schema_suggest(schema.schema_profile(_points(spark, data_dir)))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared schemas against the data they hold."""
    return schema.schema_drift(_points(spark, data_dir), _scopes(spark, data_dir))


# -------------------------------------------------------- approximate

def ivf_index_build(spark: SparkSession, data_dir: str, *, cells: int = 16) -> DataFrame:
    """Cell and centroid of every current point."""
    return approximate.ivf_index_build(_points(spark, data_dir), cells)


def search_approximate(spark: SparkSession, data_dir: str, *, cells: int = approximate.SEARCH_CELLS) -> DataFrame:
    """Hits of the inexact requests from the IVF index."""
    return approximate.search_approximate(_requests(spark, data_dir), _points(spark, data_dir),
                                          _scopes(spark, data_dir), cells)


def search_quantized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits of the oversampling requests from byte-code shortlists."""
    return approximate.search_quantized(_requests(spark, data_dir), _points(spark, data_dir),
                                        _scopes(spark, data_dir))


def search_recall(spark: SparkSession, data_dir: str, *, cells: int = approximate.SEARCH_CELLS) -> DataFrame:
    """Recall of both approximate methods per inexact request."""
    return approximate.search_recall(_requests(spark, data_dir), _points(spark, data_dir),
                                     _scopes(spark, data_dir), cells)


# ------------------------------------------------------------- export

def export_batches(spark: SparkSession, data_dir: str, *,
                   target_bytes: int = export.TARGET_BYTES) -> DataFrame:
    """Upload batch of every current point, packed greedily by size in id order."""
    return export.export_batches(_points(spark, data_dir), target_bytes)


# ------------------------------------------------------- stored state

CUT = "2026-03-01 00:00:00"  # default time between an earlier and a later state


def stored_index_search(spark: SparkSession, data_dir: str, *, since: str = CUT) -> DataFrame:
    """Hits of the inexact requests from a stored index.

    The index is written from the rows before ``since`` and then brought up to date with the others.
    """
    rows = ingest.accepted_rows(_writes(spark, data_dir), _scopes(spark, data_dir))
    folder = work_folder(spark, "stored_index")
    early = F.col("written_at") < F.lit(since).cast("timestamp_ntz")
    stored_index.update_index(ingest.current_points(rows.where(early)), folder)
    stored_index.update_index(ingest.current_points(rows.where(~early)), folder)
    return stored_index.search_index(_requests(spark, data_dir), _scopes(spark, data_dir), folder)


def _scope_edits(spark, data_dir):
    return read(spark, data_dir, "scope_edits")


def memory_apply_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memories and messages left after the edit feed of namespaces and threads, with their metadata."""
    return scope_edits.publish_edited_scopes(
        _memories(spark, data_dir), _messages(spark, data_dir, fill_ts=True), _scopes(spark, data_dir),
        read(spark, data_dir, "threads"), _scope_edits(spark, data_dir), work_folder(spark, "memory_edits"))


def namespace_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memories left after whole namespaces are dropped."""
    kept = scope_edits.publish_without_namespaces(_memories(spark, data_dir), _scopes(spark, data_dir),
                                                  _scope_edits(spark, data_dir), work_folder(spark, "namespaces"))
    return kept.select("workspace", "namespace", "memory_id", "text", "metadata", "batch_id", "pos")


def memory_consolidate(spark: SparkSession, data_dir: str, *, threshold: float = 0.7) -> DataFrame:
    """Groups of similar memories in each namespace, with the newest of each to keep."""
    return similar.consolidate(_memories(spark, data_dir), threshold)


def point_changes(spark: SparkSession, data_dir: str, *, since: str = CUT) -> DataFrame:
    """Points added, changed or removed after ``since``; the change set is also published with its contents."""
    found = changes.point_changes(ingest.accepted_rows(_writes(spark, data_dir), _scopes(spark, data_dir)),
                                  _edits(spark, data_dir), since)
    folder = work_folder(spark, "point_changes")
    publish_tables({"changes": found}, folder)
    return read_table(spark, folder, "changes").drop("vector", "payload")


def document_import(spark: SparkSession, data_dir: str, *, dimension: int = 64) -> DataFrame:
    """Points of a new collection loaded from the documents and their embeddings."""
    return bulk_load.import_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "embeddings"),
                                      work_folder(spark, "document_import"), dimension=dimension)


def filter_composed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each tenant's filters every point of a collection passes."""
    return filter_matrix.filter_composed(_requests(spark, data_dir), _points(spark, data_dir), _scopes(spark, data_dir))


def filtered_count_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of points that match each request's filter, from stored summaries."""
    folder = work_folder(spark, "count_summaries")
    filter_matrix.write_summaries(_points(spark, data_dir), folder)
    return filter_matrix.estimate_counts(_requests(spark, data_dir), _scopes(spark, data_dir), folder)


def stored_page_reads(spark: SparkSession, data_dir: str, *, page_size: int = 10) -> DataFrame:
    """A page of current points from the id of every point edit on, read from points stored in id order."""
    folder = work_folder(spark, "id_pages")
    id_pages.write_pages(_points(spark, data_dir), folder)
    cursors = _edits(spark, data_dir).withColumn("cursor", ids.canonical_id(F.col("point_id"))).where("cursor is not null")
    return id_pages.page_reads(cursors, folder, page_size)


def schema_adopt(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payload schema that each collection's points suggest, adopted as a new version."""
    return schema.publish_adopted(_points(spark, data_dir), _scopes(spark, data_dir), work_folder(spark, "schemas"))


def search_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search hits that the edit feed takes away, brings or moves."""
    reliable_checkpoint_dir(spark)
    points = _points(spark, data_dir).checkpoint()  # searched, looked up by edits and edited
    return block_search.search_impact(_requests(spark, data_dir), points, edits.apply_edit_feed(points, _edits(spark, data_dir)),
                                      _scopes(spark, data_dir))


def category_fill(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """The likely category of every point without one, by its nearest labelled points."""
    return block_search.category_fill(_points(spark, data_dir), _scopes(spark, data_dir), k)
