"""From raw documents to packed training sequences.

The stages run in order. Each takes the documents that the one before it kept, and its
result is written as a table in the shared work folder before the next stage reads it.
All but the last return documents with the columns of the input table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import language_id, line_quality, packing, simhash, suffix_dedup
from cohortlens.llm.word_ids import default_tokenizer, tokenizer_definition
from cohortlens.sources.tables import materialize, read_table

TOKENIZER = "word_bpe_49k.json"
#: A text is in a language if the language contains at least this share of its n-grams, or
#: less where the n-grams known of the language cover little of any text.
MIN_LANGUAGE_SCORE = 0.5


def clean_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines of page furniture and noise, and documents that fail the quality rules."""
    judged = line_quality.clean_lines(docs.select(F.struct("*").alias("row"), "text"))
    # Exploding the text of kept documents judges each document once; a filter would twice.
    kept = judged.select("row", F.explode(F.when(F.col("quality.kept"), F.array("quality.clean_text"))).alias("clean"))
    return _with_text(kept.select("row.*", "clean"), docs.columns, F.col("clean"))


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no known language, and set ``lang`` to the language found.

    Where no document names its language there is nothing to learn from, so all stay as they are.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs
    found = language_id.identify(docs, model, key=F.struct("*").alias("row"))
    least = F.lit(MIN_LANGUAGE_SCORE)
    for name, score in model.least_scores(MIN_LANGUAGE_SCORE).items():
        if score < MIN_LANGUAGE_SCORE:
            least = F.when(F.col("lang_pred") == name, score).otherwise(least)
    known = found.filter((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= least))
    return known.select("row.*", "lang_pred").withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Documents are told apart by id and text, so different texts under one id, and those
    without an id, are judged each by itself. An id comes before none.
    """
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    named = docs.select(F.struct("doc_id", text_hash.alias("text_hash")).alias("row"), "text")
    prints = materialize(simhash.fingerprints(named, "row"), "fingerprints")
    grouped = prints.join(simhash.fingerprint_groups(prints), "fingerprint")
    first = F.min(F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row.doc_id", "row.text_hash")).alias("kept")
    kept = grouped.groupBy("group").agg(first).select(F.col("kept.doc_id").alias("_id"), F.col("kept.text_hash").alias("_hash"))
    chosen = docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (text_hash == F.col("_hash")), "left_semi")
    return chosen.dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that occur in several places."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text"))
    cut = suffix_dedup.remove_repeated(docs, carry=others, whole_characters=True)
    return _with_text(cut, docs.columns, F.col("kept").cast("string"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences."""
    return packing.pack(docs, tokenizer_definition(default_tokenizer(TOKENIZER)))


def _with_text(rows: DataFrame, columns: list[str], text) -> DataFrame:
    rows = rows.withColumn("text", text)
    return (rows.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in columns else rows).select(columns)


STAGES = [
    ("quality rules", clean_quality),
    ("language identification", keep_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed sequences."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), "corpus-stage")
    return docs
