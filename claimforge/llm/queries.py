"""``(spark, sf_dir)`` entry points that run each operator on a directory's ``documents`` and ``embeddings`` tables.

Tokenizer files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.llm import bpe
from claimforge.llm.embedding_dedup import find_embedding_components
from claimforge.llm.jaccard_join import cluster_near_duplicates
from claimforge.llm.language import fit_language_model, identify_language
from claimforge.llm.mixing import (
    mix_sources,
    count_docs_by_source,
    compute_temperature_weights,
)
from claimforge.llm.neighbours import find_nearest_neighbours
from claimforge.llm.repeats import annotate_repeated_spans
from claimforge.llm.sharding import shuffle_into_shards, write_shards
from claimforge.llm.token_counts import token_count
from claimforge.workspace import new_scratch_path

COUNTING_TOKENIZER = "piece_bpe_32k.model"
BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 4_096
SHARDS = 8
QUERY_STRIDE = 20

TEXT_BYTES = "bigint(coalesce(octet_length(text), 0))"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file on the driver."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    n_tokens = token_count(
        "text", get_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    docs = read_table(spark, sf_dir, "documents")
    counts = docs.select(
        "doc_id", F.expr(TEXT_BYTES).alias("n_bytes"), n_tokens.alias("n_tokens")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    ranks_path = get_tokenizer_path(BPE_RANKS, tokenizer_dir)
    encoded = read_table(spark, sf_dir, "documents").select(
        "doc_id", bpe.encode("text", ranks_path).ids.alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode("ids", ranks_path), 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language and language spans, holding out a third of the documents from training."""
    held_out_expr = "crc32(string(doc_id)) % 3 <=> 1 AS held_out"
    docs = read_table(spark, sf_dir, "documents").selectExpr(
        "doc_id", "text", "lang", held_out_expr
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    predictions = docs.select(
        "doc_id", "held_out", identify_language("text", model).alias("found")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score", "found.spans"
    )


def near_duplicate_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and degree, at a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_near_duplicates(read_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes in repeated spans of at least 400 bytes, and hash the remaining bytes."""
    return annotate_repeated_spans(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        f"{TEXT_BYTES} AS n_bytes",
        f"{TEXT_BYTES} - octet_length(kept_bytes) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(f"vec_id % {QUERY_STRIDE} = 0")
    )


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's edges and connected component at a cosine similarity threshold of 0.9."""
    return find_embedding_components(read_table(spark, sf_dir, "embeddings"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build an ordered, corpus-sized training mixture, weighting each source by the square root of its size."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source")
    source_counts = count_docs_by_source(docs)
    return mix_sources(
        docs, compute_temperature_weights(source_counts), sum(source_counts.values())
    )


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents to shuffled shards with equal row counts, and read back each document's shard and slot."""
    sharded = shuffle_into_shards(
        read_table(spark, sf_dir, "documents"), ["doc_id"], SHARDS
    )
    return write_shards(sharded, new_scratch_path(spark, "shards")).selectExpr(
        "doc_id",
        f"{TEXT_BYTES} + 1 AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
