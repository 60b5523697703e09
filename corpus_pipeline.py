"""Five-stage pipeline that turns raw documents into a tokenized training mixture.

Each stage takes the Spark session, the previous stage's output and the input table directory. All but the last
preserve the ``documents`` schema. Each result is materialized in the shared checkpoint directory and read by the
next stage, so losing an executor only requires recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.llm import bpe
from claimforge.llm.jaccard_join import drop_near_duplicates
from claimforge.llm.language import fit_language_model, identify_language
from claimforge.llm.mixing import (
    compute_capped_weights,
    mix_sources,
    count_docs_by_source,
)
from claimforge.llm.queries import BPE_RANKS, read_table, get_tokenizer_path
from claimforge.llm.repeats import remove_repeated_spans
from claimforge.llm.rows import unpack_row, pack_row
from claimforge.workspace import materialize_as_parquet

MIN_LANGUAGE_SCORE = 0.5
# A little over fifty short words.
MIN_PASSAGE_BYTES = 256


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that a model trained on the ``lang`` labels confidently identifies as mostly one language.

    Null texts and texts without letters are dropped. A document's own ``lang``, null or not, is ignored during
    scoring and left unchanged. If no labelled document contains a letter, there is no training data and all are kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    scored = docs.select(
        pack_row(docs), identify_language("text", model).score.alias("score")
    )
    return unpack_row(scored.filter(F.col("score") >= MIN_LANGUAGE_SCORE))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster, plus all null and blank texts."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long repeated spans, recompute ``n_chars`` and drop documents that become blank.

    Documents without such spans, including null and empty texts, are unchanged.
    """
    return remove_repeated_spans(docs, MIN_PASSAGE_BYTES, length="n_chars")


def level_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources in training order, capping each at the mean source size.

    Large sources are downsampled and no document is repeated. Null is treated as a separate source.
    """
    weights = compute_capped_weights(count_docs_by_source(docs))
    packed = docs.select(pack_row(docs), "doc_id", "source")
    return unpack_row(
        mix_sources(packed, weights, sum(weights.values()), max_epochs=1).orderBy(
            "position"
        )
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, BPE ``token_ids`` and ``n_tokens``. Null text yields no tokens."""
    ids = bpe.encode("text", get_tokenizer_path(BPE_RANKS)).ids
    encoded = docs.select("doc_id", "lang", "source", ids.alias("token_ids"))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_identified_languages),
    ("jaccard_join", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", level_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final materialized result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
