"""Jobs over the corpus tables: each applies one operator with production settings to a whole table.

Every job takes ``(spark, data_dir)``. The results are digests of the
operators' output, small enough to compare between runs and engines.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorbay.llm import (bpe, chat, decontamination, merkle, near_vectors, quality, secret_scan, simhash, spelling,
                           substrings, topk, toxicity, training, warc)
from vectorbay.session import reliable_checkpoint_dir
from vectorbay.sources.tables import read

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder, not yet made, in the storage that all machines of the cluster share."""
    return f"{reliable_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def rank_file(folder: str | None = None) -> bytes:
    """The token ranks in ``folder``, by default the one that TOKENIZER_DIR names."""
    return bpe.read_rank_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def _predictions(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", training.held_out().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from the labelled ones."""
    docs = read(spark, data_dir, "documents")
    lexicon = toxicity.train_lexicon(docs, read(spark, data_dir, "labels"))
    return _predictions(toxicity.score_toxicity(docs, lexicon), 0.5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by dictionaries built from the labelled ones."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.train_quality(docs, read(spark, data_dir, "labels"))
    scores = quality.score_quality(docs, model).withColumnRenamed("quality_score", "score")
    return _predictions(scores, quality.KEEP_FROM)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without runs of 13 words that an earlier one holds."""
    found = substrings.drop_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")


def chat_training_texts(conversations: DataFrame) -> DataFrame:
    """Digests of the turns and of the text under the loss mask, read back from the formatted conversations."""
    formatted = chat.format_conversations(conversations).withColumn("turns", chat.parse(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = chat.loss_text(F.col("formatted"), F.col("loss_spans"))
    return formatted.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length(loss).cast("bigint").alias("loss_chars"), F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 best matches, by inner product, of every hundredth embedding among all others."""
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", topk.scaled_integers(F.col("embedding")).alias("v"))
    found = topk.search(vectors, vectors.where(F.col("vec_id") % 100 == 0), 10)
    return found.select("query_id", "rank", "vec_id", "score")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text that they decode to, as digests."""
    ranks = rank_file()
    tokens = bpe.encode_texts(read(spark, data_dir, "documents").select("doc_id", "text"), ranks).drop("text")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return bpe.decode_tokens(tokens, ranks).select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in a 10-word window of a benchmark item, and the items found."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, read(spark, data_dir, "benchmark"))
    hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"),
                        F.size("hit_items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to WARC archives and read back, with the page that each repeated payload refers to."""
    path = new_folder(spark, "archives")
    warc.write_archives(read(spark, data_dir, "pages"), path, "2026-01-01T00:00:00Z")
    found = warc.read_archives(spark, path)
    return found.select(F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest",
                        "record_type", F.col("refers_to").cast("bigint").alias("refers_to"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash of every document and the smallest id among those that close fingerprints connect it to."""
    reliable_checkpoint_dir(spark)
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    marked = simhash.add_fingerprints(docs).drop("text").checkpoint()
    return simhash.near_duplicates(marked).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, by way of a new ledger of scanned contents."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_scan.scan_secrets(docs, new_folder(spark, "ledger")).select("doc_id", "findings")

    def count(kind: str):
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def listed(findings):
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    base = F.filter("findings", lambda f: f["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("findings")).alias("spans"))


def spelling_forms(documents: DataFrame) -> DataFrame:
    """The words of all texts, each with the frequent word that it may be a misspelling of."""
    return spelling.spelling_variants(documents).select("word", "form", "root", "n", "n_near", "form_n")


def manifest_check(documents: DataFrame, presented: DataFrame) -> DataFrame:
    """Proof of every document in a new manifest, and whether the row ``presented`` for it is the same."""
    folder = new_folder(documents.sparkSession, "manifest")
    merkle.write_manifest(documents, folder)
    found = merkle.read_proofs(documents.sparkSession, folder, presented)
    siblings = F.array_join(F.flatten(F.transform("proof", lambda step: step["siblings"])), "")
    told = found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"),
                        merkle.folded(F.col("presented_leaf"), F.col("proof")).alias("folded_root"))
    return told.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of near copies, their group, and whether it is the one to keep."""
    found = near_vectors.near_vectors(read(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    return found.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
