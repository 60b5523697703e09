"""Near-duplicate text detection using a Chosen Path join on the Jaccard similarity of word n-grams.

Each run partitions the n-gram sets by sampled tokens, so sets that share those tokens land in the same bucket.
Large buckets are split recursively along two paths. Small buckets are compared by brute force, as are buckets whose
members are too similar for a split to separate them. Runs are repeated until a pair at the threshold is found with
the target recall, even at the maximum split depth reached (Christiani, Pagh and Sivertsen, "Scalable and robust set
similarity join", ICDE 2018). Every link is verified against the full sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.functions.columns import alias_expressions
from claimforge.functions.frames import union_by_name
from claimforge.llm import linking
from claimforge.llm.batches import rebatch_by_bytes, flatten_binary
from claimforge.llm.crowds import CLIQUE_MARGIN, split_skewed_buckets
from claimforge.llm.rows import document_key, unpack_row, pack_row
from claimforge.llm.shingles import SKETCH_TOKENS, shingle_sets, signatures
from claimforge.llm.tiles import intersection_sizes
from claimforge.operators.joins import broadcast_if_small, salted_join
from claimforge.workspace import materialize_as_parquet

BRANCHES = 2
PLANNED_DEPTH = 4
MAX_SPLIT_TOKENS = 16
# A bucket is not split if its members' similarity is at least this fraction of the threshold.
SIMILAR_FRACTION = 0.85
SAMPLED_MEMBERS = 4
# When sizing blocks, a text counts as one item per this many bytes.
ITEM_BYTES = 4_096


@dataclass(frozen=True)
class JoinSettings:
    """Similarity criteria and target recall for the near-duplicate join.

    Attributes:
        recall: Minimum probability of finding a pair at the threshold; recall is higher for more similar pairs.
        small_bucket: Buckets up to this size are compared by brute force.
    """

    threshold: float = 0.8
    words: int = 5
    recall: float = 0.99
    small_bucket: int = 250
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0.1 <= self.threshold <= 1
            and 0 < self.recall <= 0.999
            and self.words > 0
            and self.small_bucket > 1
        ):
            raise ValueError(
                f"Expected a threshold from 0.1 to 1, a recall up to 0.999 and positive sizes: {self}"
            )

    @property
    def split_tokens(self) -> int:
        """Maximum tokens per split for which a pair at the threshold is expected to collide on at least one branch."""
        counts = range(1, MAX_SPLIT_TOKENS + 1)
        return max(
            (count for count in counts if BRANCHES * self.threshold**count >= 1),
            default=1,
        )

    @property
    def least_agreement(self) -> float:
        """Minimum number of matching sketch tokens for a pair to proceed to exact verification."""
        stddev = math.sqrt(SKETCH_TOKENS * self.threshold * (1 - self.threshold))
        return SKETCH_TOKENS * self.threshold - linking.SKETCH_SIGMAS * stddev - 1

    def recall_after(self, depths: list[int]) -> float:
        """Return the probability of finding a pair at the threshold, given each run's recursion depth."""
        recall = 0.0
        for matches in range(
            max(math.ceil(self.least_agreement), 0), SKETCH_TOKENS + 1
        ):
            survival = [
                collision_prob := (matches / SKETCH_TOKENS) ** self.split_tokens
            ]
            for _ in range(max(depths, default=0)):
                survival.append(collision_prob * (1 - (1 - survival[-1]) ** BRANCHES))
            prob = self.threshold**matches * (1 - self.threshold) ** (
                SKETCH_TOKENS - matches
            )
            recall += (
                math.comb(SKETCH_TOKENS, matches)
                * prob
                * (1 - math.prod(1 - survival[d] for d in depths))
            )
        return recall


DEFAULT_SETTINGS = JoinSettings()


def cluster_near_duplicates(
    docs: DataFrame,
    settings: JoinSettings = DEFAULT_SETTINGS,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity.

    Returns one row per document with its id, ``class_id``, ``n_links`` and ``kept``. Two documents are linked if
    their similarity is at least the threshold. ``n_links`` counts direct links, including exact duplicates. Each
    cluster is a connected component; ``class_id`` is its smallest id, and that document is marked as ``kept``.

    Texts are compared in full. A text shorter than one n-gram links only to texts with the same words, and a null
    or blank text has no links. Null ids sort last. Repeated rows count as exact duplicates and get identical
    results. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    clusters = _build_clusters(docs, settings, id_column, text)
    return clusters.select(F.col("id").alias(id_column), "class_id", "n_links", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    settings: JoinSettings = DEFAULT_SETTINGS,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the documents kept by :func:`cluster_near_duplicates`, with all columns and no duplicate rows."""
    duplicates = _build_clusters(docs, settings, id_column, text).filter("NOT kept")
    keyed = docs.select(pack_row(docs), document_key(id_column, text))
    return unpack_row(
        keyed.join(duplicates, "key", "left_anti").dropDuplicates(["key"])
    )


def _build_clusters(
    docs: DataFrame, settings: JoinSettings, id_column: str, text: str
) -> DataFrame:
    ngram_size, seed = settings.words, settings.seed
    threshold = settings.threshold
    min_matches = settings.least_agreement

    @F.arrow_udf("digest binary, sketch binary, bits long")
    def compute_signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rebatch_by_bytes(batches):
            yield signatures(shingle_sets(batch, ngram_size), seed)

    def sketches_match(
        sketches: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        tokens = flatten_binary(sketches)[0].view(np.uint16).reshape(-1, SKETCH_TOKENS)
        right_tokens = tokens[right]
        return (
            np.array(
                [
                    (right_tokens == row).sum(axis=1, dtype=np.uint8)
                    for row in tokens[left]
                ]
            )
            >= min_matches
        )

    def texts_match(
        contents: pa.Array,
        left: np.ndarray,
        right: np.ndarray,
        cutoff: float = threshold,
    ) -> np.ndarray:
        shingles = shingle_sets(contents, ngram_size)
        sizes = np.diff(shingles.offsets.to_numpy())
        overlap = intersection_sizes(shingles, left, right)
        return overlap / (sizes[left, None] + sizes[right] - overlap) >= cutoff

    content = F.make_valid_utf8(text).alias("content")
    texts = docs.select(
        F.col(id_column).alias("id"), document_key(id_column, text), content
    )
    item_weight = F.expr(
        f"least(ceil(octet_length(content) / {ITEM_BYTES}), {linking.BLOCK_ITEMS}) AS room"
    )
    with_signatures = texts.select(
        "id", "key", item_weight, compute_signatures("content").alias("signature")
    )
    items = materialize_as_parquet(
        with_signatures.select("id", "key", "room", "signature.*")
    )
    nodes = linking.deduplicate_by_digest(items, "sketch", "bits", "room")

    join_texts = partial(_join_texts, nodes=nodes, texts=texts)
    in_clique = partial(texts_match, cutoff=(1 + threshold) / 2 + CLIQUE_MARGIN)
    members, clique_links = split_skewed_buckets(
        _build_candidate_buckets(nodes, settings), join_texts, in_clique
    )
    with_sketches = linking.add_earlier_buckets(members).join(
        nodes.select("node", "sketch"), "node"
    )
    candidates = linking.filter_by_sketch(
        linking.assign_tiles(with_sketches), sketches_match
    )
    return linking.classes(
        items,
        nodes,
        linking.compute_links(join_texts(candidates), texts_match).union(clique_links),
    )


def _join_texts(rows: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each node's ``copies`` and ``content``. Rows are grouped by node first so each text is joined only once."""
    grouped = rows.groupBy("node").agg(
        F.collect_list(F.struct(*rows.drop("node").columns)).alias("rows")
    )
    keyed = materialize_as_parquet(
        grouped.join(nodes.select("node", "copies", "first.key"), "node")
    )
    matched_texts = texts.join(
        broadcast_if_small(keyed.select("key"), keyed.count()), "key", "semi"
    )
    joined = keyed.join(matched_texts, "key").dropDuplicates(["key"])
    return joined.select("node", "copies", "content", F.inline("rows"))


def _build_candidate_buckets(nodes: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return ``bucket``, ``node`` and ``room`` for the final buckets of enough runs to reach the target recall."""
    buckets, depths, depth = [], [], PLANNED_DEPTH
    while settings.recall_after(depths) < settings.recall:
        num_runs = 1
        while settings.recall_after(depths + [depth] * num_runs) < settings.recall:
            num_runs += 1 + num_runs // 32
        levels = _split_recursively(
            nodes, range(len(depths), len(depths) + num_runs), settings
        )
        depth = len(levels) - 1
        buckets += levels
        depths += [depth] * num_runs
    return union_by_name(buckets)


def _split_recursively(
    nodes: DataFrame, run_ids: range, settings: JoinSettings
) -> list[DataFrame]:
    """Return the members of the final buckets at each depth. All runs and buckets at a depth are split together."""
    roots = F.array(
        *(F.xxhash64(F.lit(settings.seed), F.lit(run_id)) for run_id in run_ids)
    )
    paths = nodes.withColumn("bucket", F.explode(roots))
    levels = []
    while True:
        # The path hash selects a sketch position, and the set's token at that position extends the path.
        for _ in range(settings.split_tokens):
            token = F.expr(
                f"substring(sketch, 1 + 2 * int(pmod(bucket, {SKETCH_TOKENS})), 2)"
            )
            paths = paths.withColumn("bucket", F.xxhash64("bucket", token))
        bucket_stats = materialize_as_parquet(_compute_bucket_stats(paths, settings))
        assignments = paths.select("bucket", "node", "room")
        members = materialize_as_parquet(
            salted_join(assignments, bucket_stats, ["bucket"], size="size")
        )
        levels.append(members.filter("is_final").select(assignments.columns))
        if bucket_stats.filter("NOT is_final").isEmpty():
            return levels
        branches = F.explode(
            F.array(
                *(F.xxhash64("bucket", F.lit(branch)) for branch in range(BRANCHES))
            )
        )
        members_to_split = members.filter("NOT is_final").select("node", "bucket")
        paths = members_to_split.join(nodes, "node").withColumn("bucket", branches)


def _compute_bucket_stats(paths: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compute ``size`` and ``is_final`` for non-singleton buckets, deduplicating small buckets by membership."""
    samples = [
        f"min_by(bits, hash({salt}, bucket, bits))" for salt in range(SAMPLED_MEMBERS)
    ]
    distances = [
        f"bit_count({left} ^ {right})"
        for index, left in enumerate(samples)
        for right in samples[:index]
    ]
    # Different tokens give different bits half the time, so disjoint sets differ in about 32 of the 64 bits.
    similarity = f"1 - ({' + '.join(distances)}) / {32 * len(distances)}"
    buckets = paths.groupBy("bucket").agg(
        *alias_expressions(
            size="count(*)", similarity=similarity, members="bit_xor(xxhash64(node))"
        )
    )
    is_small = f"size <= {settings.small_bucket}"
    return (
        buckets.filter("size > 1")
        .groupBy("size", F.expr(f"IF({is_small}, members, bucket) AS members"))
        .agg(*alias_expressions(bucket="min(bucket)", similarity="max(similarity)"))
        .selectExpr(
            "bucket",
            "size",
            f"{is_small} OR similarity >= {SIMILAR_FRACTION * settings.threshold} AS is_final",
        )
    )
