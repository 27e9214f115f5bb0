"""Build training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the corpus directory, and processes the
full output of the previous stage. Every stage except the last returns the `documents` columns.

    spark-submit corpus_pipeline.py /corpus /out/pieces
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline import settings
from tideline.llm import jaccard_join, line_dedup, mixing, packing, toxicity
from tideline.llm.queries import (
    END_OF_DOCUMENT_ID,
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    TOKENIZER,
)
from tideline.llm.tables import DOCUMENTS, LABELS
from tideline.llm.words import WORD_PATTERN, word_count
from tideline.llm.workspace import workspace

DOCUMENT_COLUMNS = DOCUMENTS.schema.names


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled corpus and drop the documents it flags."""
    model = toxicity.train_toxicity(
        DOCUMENTS.read(spark, sf_dir), LABELS.read(spark, sf_dir)
    )
    return toxicity.drop_toxic(docs.select(DOCUMENT_COLUMNS), model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, dropping a document only if this removes all of its words."""
    deduped_df = line_dedup.dedup_lines(docs.select(DOCUMENT_COLUMNS))
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered_df = deduped_df.where(is_unchanged | F.col("text").rlike(WORD_PATTERN))
    return filtered_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (five-word shingle Jaccard >= 0.8)."""
    return jaccard_join.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight to the input's total word count, returning one row per draw."""
    docs = docs.select(DOCUMENT_COLUMNS)
    weights = mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    mixture = mixing.mix_sources(docs, word_count(F.col("text")), weights)
    return mixture.documents().select(DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, split and pack documents, returning each piece's token ids and sequence position."""
    pieces = packing.tokenize_and_split(
        docs, TOKENIZER, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each as Parquet in the shared directory."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        with workspace(spark) as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    corpus, output = sys.argv[1:]
    run(
        settings.session_builder("corpus-pipeline").getOrCreate(), corpus
    ).write.parquet(output)
