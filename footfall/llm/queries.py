"""Queries that apply each operator, with production settings, to a full table of the dataset in ``data_dir``.

Vocabulary files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.bpe import encode
from footfall.llm.main_text import extract_main_text
from footfall.llm.minhash import MinHash, cluster_near_duplicates
from footfall.llm.neighbours import nearest_neighbours
from footfall.llm.packing import pack_documents
from footfall.llm.passages import cut_repeated_passages
from footfall.llm.pii import find_pii
from footfall.llm.quality import evaluate_document_quality
from footfall.llm.quotations import format_conversations
from footfall.llm.token_counts import count_tokens

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
QUERY_ID_MODULUS = 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``embeddings`` or ``conversations`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 of each packed piece's token ids, so that a data loader can verify them."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return the position of each piece."""
    return with_checksums(
        pack_documents(read_corpus_table(spark, data_dir, "documents"), BYTE_VOCABULARY)
    ).drop("ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the full table for the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of near-duplicates that share 80% of their word bigrams."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), MinHash(shingle_words=2)
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a chat transcript in reply order, with quotations removed."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), WORD_VOCABULARY
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return cut_repeated_passages(read_corpus_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, and whether it and its source pass the quality rules."""
    return evaluate_document_quality(read_corpus_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's high-confidence PII, and all spans as ``kind:start:end``."""

    def format_spans(spans_col: str) -> Column:
        return F.array_join(
            F.transform(
                spans_col,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    detections = find_pii(read_corpus_table(spark, data_dir, "documents"))
    return detections.withColumn(
        "base", F.filter("spans", lambda span: span.certain)
    ).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the text decoded from them."""
    encoded = encode(
        read_corpus_table(spark, data_dir, "documents"),
        WORD_VOCABULARY,
        with_decoded=True,
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
