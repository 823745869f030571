"""Ready-made jobs over the tables ``documents``, ``pages`` and ``embeddings``.

Each takes ``(spark, folder)`` and returns one row per document, page or vector, with
digests in place of long texts and id lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import byte_bpe, class_lm, embedding_links, language_id, line_quality, packing, simhash, suffix_dedup, token_files, url_filter, warc, whitening
from cohortlens.llm.word_ids import default_tokenizer, tokenizer_definition
from cohortlens.sources.tables import new_location, read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    definition = tokenizer_definition(default_tokenizer(WORD_TOKENIZER))
    pieces = packing.pack(read_table(spark, folder, "documents"), definition)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document, and the text decoded from them."""
    definition = tokenizer_definition(default_tokenizer(BYTE_TOKENIZER))
    encoded = byte_bpe.encode(read_table(spark, folder, "documents"), definition)
    digests = encoded.select(
        F.struct("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256")).alias("row"), "ids"
    )
    decoded = byte_bpe.decode(digests, definition, id_column="row")
    return decoded.select("row.*", F.sha2("decoded", 256).alias("decoded_sha256"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back from them."""
    archives = new_location(spark, "warc")
    warc.write_warc(read_table(spark, folder, "pages"), archives)
    return warc.read_warc(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def store_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to binary files and list what is read back."""
    files = new_location(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), files, tokenizer_definition(default_tokenizer(WORD_TOKENIZER)))
    return token_files.read_token_files(spark, files).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups that lie within four bits."""
    groups = simhash.simhash_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def judge_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts of all documents, and whether line-first cleaning keeps them."""
    judged = line_quality.clean_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select("doc_id", *(f"quality.{c}" for c in counts))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them.

    A document is held out of training if the CRC-32 of its id leaves remainder 1 by 3.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language_id.train(docs.filter(~held_out))
    found = language_id.identify(docs, model, key=F.struct("doc_id", held_out.alias("held_out")).alias("key"))
    return found.select("key.*", "lang_pred", "score")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere too."""
    cut = suffix_dedup.remove_repeated(read_table(spark, folder, "documents"))
    n_removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return cut.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents under a class-based model of nine tenths of them.

    A document is held out of training if the CRC-32 of its id is divisible by 10.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    model = class_lm.train(docs.filter(~held_out))
    scored = class_lm.score(docs, model, key=F.struct("doc_id", held_out.alias("held_out")).alias("key"))
    return scored.select("key.*", "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links, groups and survivors among all vectors with a cosine of 0.95 or more."""
    return embedding_links.link_vectors(read_table(spark, folder, "embeddings"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 leading components of every embedding, whitened, one row each.

    ``deviation`` is null where it exceeds a bigint, from some 100 million distinct vectors on.
    """
    white = whitening.whiten(read_table(spark, folder, "embeddings"))
    return white.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page, by rules for sites and the reputation of hosts."""
    return url_filter.filter_urls(read_table(spark, folder, "pages"), URL_RULES)
