"""Named queries ``(spark, data_dir) -> DataFrame`` that run each operator on its full table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, log1p, sha2

from tallyframe.llm import (
    chat,
    chunk_reuse,
    embeddings,
    jaccard,
    packing,
    quality,
    repeats,
    secret_scan,
    sharding,
    toxicity,
)
from tallyframe.llm.starter_findings import generate_synthetic_findings
from tallyframe.llm.storage import materialize_to_parquet
from tallyframe.llm.tokenizer import get_vocabulary_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
N_SHARDS = 40


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def audited_chat_examples(turns: DataFrame) -> DataFrame:
    """Build training examples for each conversation and compute digests of their content."""
    return chat.audit_examples(
        chat.build_prefix_target_examples(turns, keep_unanswered=True)
    )


CHAT_DIGESTS_SQL = """
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS whole,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS loss
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(whole) AS turns_sha256,
       length(loss) AS loss_chars, sha256(loss) AS loss_sha256
FROM joined
"""


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, then hash the token ids and the decoded text."""
    docs = load(spark, data_dir, "documents")
    vocab_path = get_vocabulary_path(BYTE_VOCABULARY)
    return chunk_reuse.encode(docs, vocab_path, round_trip=True).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "n_reused",
    )


def pieces_with_checksums(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces of up to 2,048 tokens and checksum each piece's token ids."""
    pieces = packing.tokenize_into_pieces(docs, get_vocabulary_path(WORD_VOCABULARY))
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in a packed 2,048-token sequence, omitting the token ids."""
    return packing.place_pieces(
        pieces_with_checksums(load(spark, data_dir, "documents")).drop("ids")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and its results under the base and current policy."""
    evaluated = quality.apply_policy(
        quality.write_quality_metrics(load(spark, data_dir, "documents"))
    )
    base_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = ~quality.BASE_POLICY.keeps(col("failures"))
    return evaluated.select(
        *base_cols,
        base_failed.alias("base_failed"),
        "kept",
        "failures",
        "policy_version",
    )


BASE_QUALITY_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [l FOR l IN split(whole, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
    ) AS content
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 8))
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1)
    WHERE len(content) = 8
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN (SELECT doc_id, count(*) AS n FROM covered GROUP BY doc_id) USING (doc_id)
"""


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity classifier chain on a sample of the labelled documents."""
    labels = load(spark, data_dir, "labels").select("doc_id", "toxic")
    sample = toxicity.sample_labelled_documents(
        load(spark, data_dir, "documents"), labels
    )
    return toxicity.fit_from_binary_labels(sample)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probabilities and prediction."""
    return toxicity.score_documents(
        load(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of equal byte size, split by language, source and length."""
    metadata = materialize_to_parquet(
        load(spark, data_dir, "documents").select(
            "doc_id",
            "lang",
            "source",
            log1p("n_chars").alias("magnitude"),
            sharding.stored_size().alias("size"),
            crc32(coalesce("text", lit(""))).alias("text_crc32"),
        )
    )
    tree = sharding.fit_tree(
        metadata, ["lang", "source", "magnitude"], col("size"), n_shards=N_SHARDS
    )
    shard_exprs = ["'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"]
    return sharding.assign_shards(metadata, tree).selectExpr(
        "doc_id", "size", "text_crc32", *shard_exprs
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and component at a cosine similarity of 0.93."""
    return embeddings.find_near_duplicates(load(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte windows and hash the remaining bytes."""
    return repeats.find_repeats(load(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected secrets and redacted text."""
    forest = secret_scan.fit_forest(generate_synthetic_findings(spark))
    return secret_scan.scan(load(spark, data_dir, "documents"), forest)


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity of 0.75 over five-word shingles."""
    return jaccard.find_duplicate_clusters(load(spark, data_dir, "documents"))
