"""Queries that run each operator on a corpus directory with the production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.columns import evaluate_once, is_true
from tideline.llm import (
    chat,
    fertility,
    jaccard_join,
    language,
    line_dedup,
    mixing,
    packing,
    repeats,
    search,
    toxicity,
)
from tideline.llm.tables import CONVERSATIONS, DOCUMENTS, EMBEDDINGS, LABELS
from tideline.llm.words import word_count

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
SOURCE_WEIGHTS = (5, 2, 1)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a toxicity model with a 20% holdout and score every document."""
    docs = DOCUMENTS.read(spark, sf_dir)
    held_out = _in_fold(0, of=5)
    model = toxicity.train_toxicity(docs, LABELS.read(spark, sf_dir).where(~held_out))
    scored = toxicity.with_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of documents at 85% Jaccard similarity on four-word shingles."""
    similarity = jaccard_join.JaccardSimilarity(shingle_words=4, min_percent=85)
    return jaccard_join.jaccard_components(DOCUMENTS.read(spark, sf_dir), similarity)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and token ID checksum."""
    docs = DOCUMENTS.read(spark, sf_dir)
    pieces = packing.tokenize_and_split(
        docs, TOKENIZER, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    checksums = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(checksums, SEQUENCE_TOKENS)


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train language dictionaries with a 25% holdout and predict every document's language."""
    docs = DOCUMENTS.read(spark, sf_dir).withColumn("held_out", _in_fold(2, of=4))
    dictionaries = language.train_dictionaries(docs.where("NOT held_out"))
    return language.with_language(docs, dictionaries).select(
        "doc_id", "held_out", "lang_pred", "score", "margin", "lang_accepted"
    )


def chat_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render each conversation once per participant, with the spans to train on."""
    return chat.rotate_perspectives(CONVERSATIONS.read(spark, sf_dir))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-byte windows seen in earlier documents; return counts and a hash of the rest."""
    return repeats.remove_repeats(DOCUMENTS.read(spark, sf_dir), window=50).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantize embeddings to steps of 1/256 and return the top 5 matches for every 50th ID."""

    def quantize(component: Column) -> Column:
        scaled = 256 * component.cast("double")
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    vector = evaluate_once(F.transform("embedding", quantize)).alias("vector")
    vectors = EMBEDDINGS.read(spark, sf_dir).select("vec_id", vector)
    return search.build_index(vectors).search(vectors.where("vec_id % 50 = 0"), k=5)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check documents against the base rules and per-language fertility bands, with reasons."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return fertility.evaluate_quality(DOCUMENTS.read(spark, sf_dir)).select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        *fertility.METRIC_COLUMNS,
        "reasons"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a corpus-sized weighted mix."""
    docs = DOCUMENTS.read(spark, sf_dir)
    doc_sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mix = mixing.mix_sources(
        doc_sizes,
        F.col("size"),
        mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS),
    )
    return mix.report().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document's text."""
    return line_dedup.dedup_lines(
        DOCUMENTS.read(spark, sf_dir).select("doc_id", "text")
    )


def _in_fold(fold: int, of: int) -> Column:
    return is_true(F.crc32(F.col("doc_id").cast("string")) % of == fold)
