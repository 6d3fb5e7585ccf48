"""Predefined corpus reports. Each takes a SparkSession and a directory with `documents`, `labels` and `benchmark`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linegauge.llm.bottom_k import SimilarityConfig
from linegauge.llm.contamination import ContaminationDetector
from linegauge.llm.documents import read_corpus_table
from linegauge.llm.exact_copies import find_exact_duplicates
from linegauge.llm.near_copies import find_near_duplicates
from linegauge.llm.packing import pack_sequences, explode_sequence_chunks
from linegauge.llm.passages import remove_repeated_passages
from linegauge.llm.quality import QualityClassifier
from linegauge.llm.secret_scan import NOVEL_KIND, PATTERN_KINDS, find_secrets
from linegauge.llm.token_counts import apply_edits, count_tokens
from linegauge.llm.token_files import read_token_files, write_token_files
from linegauge.sources.scratch import materialize, new_scratch_path

END_ID = 0
REDACTION = "[REDACTED]"


def deduplicate_corpus_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the passages of 50 or more words that also occur in an earlier document."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as flat token files and read back each document's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "token-files")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), output_dir, end_id=END_ID
    )
    tokenized = read_token_files(spark, output_dir)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into sequences of 1,024 tokens and return the position of each document chunk."""
    sequences = pack_sequences(
        read_corpus_table(spark, data_dir, "documents"), end_id=END_ID
    )
    return explode_sequence_chunks(sequences).drop("token_ids")


def held_out() -> Column:
    """Return a predicate for the holdout set: the third of documents excluded from training to measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    return QualityClassifier.fit(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the holdout labels."""
    score = fit_quality_classifier(spark, data_dir).score()
    return (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the latest document (largest id) with identical text."""
    return find_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents"), keep="largest"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in each document without exposing their values in the report."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans(NOVEL_KIND)).cast("long").alias("n_novel"),
    )


def count_redacted_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens before and after secret redaction, and the characters that were re-encoded."""
    documents = read_corpus_table(spark, data_dir, "documents")
    counts = materialize(count_tokens(documents), "token-counts")
    edits = find_secrets(documents).select(
        "doc_id", F.inline_outer("spans"), F.lit(REDACTION).alias("replacement")
    )
    edited = apply_edits(counts, documents, edits).select(
        "doc_id", F.struct("*").alias("edited")
    )
    return counts.join(edited, "doc_id", "left").selectExpr(
        "doc_id",
        "n_chars",
        "n_tokens",
        "coalesce(edited.n_tokens, n_tokens) AS n_tokens_redacted",
        "zeroifnull(edited.n_edits) AS n_edits",
        "zeroifnull(edited.encoded_chars) AS encoded_chars",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination by word 13-gram overlap, and summarize the matched items."""
    detector = ContaminationDetector(read_corpus_table(spark, data_dir, "benchmark"))
    return detector.report(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents with at least 80% four-word shingle overlap, keeping the smallest id."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=4),
    )
