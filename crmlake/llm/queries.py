"""The corpus operators applied to a folder of tables, each with its production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmlake.llm.bpe_words import tokenizer_file
from crmlake.llm.centroid_clusters import cluster_vectors
from crmlake.llm.chat_format import format_conversations, read_loss, read_turns, text_parts
from crmlake.llm.common import new_folder, read_table, staged
from crmlake.llm.fingerprints import near_duplicates
from crmlake.llm.lexical_search import best_documents
from crmlake.llm.license_scan import scan_licenses
from crmlake.llm.line_quality import fit_line_field, score_quality
from crmlake.llm.line_templates import drop_recurring_lines
from crmlake.llm.page_text import extract_text
from crmlake.llm.phrase_index import contamination
from crmlake.llm.token_files import read_token_files, write_token_files
from crmlake.llm.vector_forest import near_vectors
from crmlake.llm.web_archives import assemble_captures, read_archives, write_archives
from crmlake.llm.word_encoding import decode_documents, encode_documents

DOCUMENT_END = 2


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to seekable files and describe what they hold."""
    folder = new_folder(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), folder, tokenizer_file(), DOCUMENT_END)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document to BPE ids, decode the ids again, and give digests of both."""
    tokenizer = tokenizer_file()
    # Written in between, so that no core holds the workers of both steps at once.
    encoded = staged(encode_documents(read_table(spark, tables_dir, "documents"), tokenizer), "token-ids")
    decoded = decode_documents(encoded, tokenizer)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to web archives, read them back and assemble one row per capture."""
    files = write_archives(read_table(spark, tables_dir, "pages"), new_folder(spark, "web-archives"))
    records = staged(read_archives(spark, files).drop("payload"), "records")
    captures = assemble_captures(records).select(
        F.col("metadata.fields")["page-id"].cast("long").alias("page_id"), "record_id", "target_uri",
        "payload_bytes", "payload_digest", "record_type", F.col("refers_to").alias("original"))
    originals = captures.where("record_type = 'response'").select(
        F.col("record_id").alias("original"), F.col("page_id").alias("refers_to"))
    revisits = captures.where("record_type = 'revisit'").join(originals, "original", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "target_uri"]
    responses = captures.where("record_type = 'response'").withColumn("refers_to", F.lit(None).cast("long"))
    return responses.select(columns).union(revisits.select(columns))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most four bits."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4, most_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link embeddings with a cosine of at least 0.95 and keep one of each connected group."""
    found = near_vectors(read_table(spark, tables_dir, "embeddings"), least_cosine=0.95)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name the licenses that each document refers to or carries a notice of."""
    found = scan_licenses(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", "n_words", F.col("n_references").alias("n_base"), "first_word", "last_word",
        F.array_join("reference_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the benchmark passages of 13 words that each document repeats."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), window=13)
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        "contaminated", "n_near")


LEAST_QUALITY = 0.7
HELD_OUT = "crc32(cast(cast(doc_id as string) as binary)) % 4 = 2"


def scored_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with a quality score, learned from the labels that are not held out."""
    labels = read_table(spark, tables_dir, "labels").where(f"not ({HELD_OUT})")
    return score_quality(docs, fit_line_field(read_table(spark, tables_dir, "documents"), labels))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the quality of every document by its lines."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return scored_documents(spark, docs, tables_dir).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop lines whose template an earlier document already has."""
    found = drop_recurring_lines(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", "text")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the ten documents that share most with each benchmark item."""
    return best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k=10)


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster the embeddings around 40 centroids; inertia adds up squared distances, a null if beyond 64 bits."""
    assigned, centroids = cluster_vectors(read_table(spark, tables_dir, "embeddings"), clusters=40, rounds=5)
    names = [(i, ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())]
    spread = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    whole = F.try_sum("cluster_inertia").over(Window.partitionBy())  # over one row a cluster
    described = spread.withColumn("inertia", whole).join(spark.createDataFrame(names, "cluster int, centroid string"), "cluster")
    return assigned.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))


def conversation_texts(conversations: DataFrame) -> DataFrame:
    """Format conversations for training, and give digests of the turns and of the texts to learn as read back."""
    turns = conversations.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts"))
    written = staged(format_conversations(turns), "conversations")
    read = written.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_loss(F.col("formatted"), F.col("loss")).alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
