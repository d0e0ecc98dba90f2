"""One function for each operator, applying it to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm import alignment, bagminhash, chains, maxscore, packing, phrases, pieces, polytope, ranking, resampling, suffixes, tokenfiles, warc, wordtokens
from obsflow.session import workspace


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's place and checksum."""
    folder = workspace(spark, "token-files")
    tokenfiles.write_token_files(table(spark, data_dir, "documents"), folder, wordtokens.tokenizer_path(), end_id=2)
    return tokenfiles.read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 ids and return each piece's place and checksum."""
    packed = packing.pack(table(spark, data_dir, "documents"), wordtokens.tokenizer_path(), end_id=1)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back, and return each record's type, payload size and digest."""
    folder = workspace(spark, "archives")
    warc.write_archives(table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into pieces, decode them again, and return digests of the ids and of the text."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.recode_pieces(docs, pieces.model_path()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_chain(spark: SparkSession, data_dir: str) -> chains.Chain:
    """A chain for junk and toxicity, in this order, fitted on the folder's labels."""
    labels = table(spark, data_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    return chains.fit_chain(table(spark, data_dir, "documents"), labels, ["junk", "toxic"])


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a classifier chain; ``toxic`` marks those to reject."""
    probabilities = toxicity_chain(spark, data_dir).probabilities(F.col("text"))
    scored = table(spark, data_dir, "documents").select("doc_id", probabilities.alias("p"))
    return scored.select("doc_id", F.col("p")[0].alias("p_junk"), F.col("p")[1].alias("p_toxic"),
                         (F.col("p")[1] >= 0.5).alias("toxic"))


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all documents towards those labelled as good; the rows are the documents kept."""
    good = table(spark, data_dir, "labels").where("quality = 1")
    return resampling.resample(table(spark, data_dir, "documents"), good)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all embeddings with a cosine of at least 0.9 and name their components."""
    return polytope.near_vectors(table(spark, data_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best matches among all embeddings for every one whose vec_id is divisible by 50."""
    vectors = table(spark, data_dir, "embeddings")
    return maxscore.top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that share at least 0.8 of their five-word shingles."""
    return bagminhash.near_documents(spark, table(spark, data_dir, "documents")).select("doc_id", "component_id", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 bytes that earlier documents hold from all documents; a digest of what remains."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return suffixes.remove_repeats(spark, docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how a byte-level and a SentencePiece tokenizer cut all documents, with counts of linked ids."""
    return alignment.align_tokens(spark, table(spark, data_dir, "documents"), workspace(spark, "alignment"),
                                  alignment.byte_tokenizer_path(), pieces.model_path())


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all documents that hold ten consecutive words of a benchmark item, and count the words inside such passages."""
    found = phrases.find_passages(spark, table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"),
                                  workspace(spark, "positions"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their words."""
    return ranking.search(spark, table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"),
                          workspace(spark, "ranking"), k=50)
