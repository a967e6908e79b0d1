"""Hard negative mining for contrastive training: rows with another label that score close to an anchor's positives.

Scores are integer inner products, and the result is exact. Every row is stored with a one-bit quantization code, which
gives guaranteed lower and upper bounds on its score. Only rows whose bounds can still reach the top k are scored.

Anchors and rows are each hash-partitioned into blocks by id, so neither a large label nor many duplicate vectors cause
skew. Each anchor block is compared with each row block once for positives and once for negatives, and emits only its
local top k. The cost is proportional to anchors times rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
)

from kintrace.llm.bit_codes import BitCodes, random_rotation
from kintrace.llm.vectors import to_matrix, to_vectors, embedding, is_finite, vec_id
from kintrace.storage.workspace import materialize

# Upper bound on scores, so that multiplying a score by 100 cannot overflow a long.
_SCORE_LIMIT = 1 << 56
# For each top-k slot, this many rows with the best estimates are scored first, to set a pruning threshold for the rest.
_TRIALS_PER_SLOT = 4
_QUANTIZED_SCHEMA = (
    "vector array<int>, signs array<long>, alignment double, residual double"
)


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings. Each anchor gets up to `positives` positives, and each positive up to `negatives` negatives that
    score from `least_percent` through `most_percent` of its score. An element x is quantized to floor(`scale` * x).

    A task holds two blocks of about `block_entries` elements. Neither that nor the rotation `seed` affects the result.
    """

    positives: int = 5
    negatives: int = 10
    least_percent: int = 30
    most_percent: int = 90
    scale: int = 256
    block_entries: int = 1 << 21
    seed: int = 0


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return (`anchor_id`, `positive_id`, `negative_id`) triplets with the negative's 1-based `rank` and both scores.

    `embeddings` has `vec_id`, `embedding` and a `label` of any simple type. An anchor's positives are the top-scoring
    other rows with its label. Higher scores rank first, and ties go to the smaller id. A positive with no negative in
    its score range produces no row, which is always the case if its score is below zero.

    Rows are dropped if the id, label or vector is null, or an element is null or not finite. Rows are deduplicated by
    id, keeping the minimum by label and vector. Short and empty vectors are zero-padded. An empty input returns no
    rows. Raises `ValueError` if the vectors are large enough for scores to overflow.
    """
    index = _Index.build(embeddings, is_anchor, config)
    anchors = materialize(
        index.rows.where("is_anchor").select(
            col("vec_id").alias("anchor_id"), "label", "vector"
        )
    )
    full_range = _score_band(
        col("anchor_id"), lit(0), lit(-_SCORE_LIMIT), lit(_SCORE_LIMIT)
    )
    positives = index.best(
        anchors.withColumn("bands", array(full_range)),
        config.positives,
        same_label=True,
    )

    low = expr(f"(score * {config.least_percent} + 99) div 100")
    high = expr(f"score * {config.most_percent} div 100")
    bands = collect_list(_score_band(col("vec_id"), col("score"), low, high)).alias(
        "bands"
    )
    anchor_bands = materialize(
        positives.where(col("score") >= 0).groupBy("anchor_id").agg(bands)
    )
    return index.best(
        anchors.join(anchor_bands, "anchor_id"), config.negatives, same_label=False
    ).select(
        "anchor_id",
        col("band_id").alias("positive_id"),
        "rank",
        col("vec_id").alias("negative_id"),
        col("band_score").alias("positive_score"),
        col("score").alias("negative_score"),
    )


def _score_band(band_id: Column, score: Column, low: Column, high: Column) -> Column:
    """Build a band: the inclusive score range `low` to `high` for a top-k search, tagged with an id and a score."""
    return array(band_id, score, low, high).cast("array<long>")


@dataclass(frozen=True)
class _Index:
    """The materialized `rows` with their quantized vectors and bit codes, and the number of row and anchor blocks."""

    rows: DataFrame
    rotation: np.ndarray
    row_blocks: int
    anchor_blocks: int

    @classmethod
    def build(
        cls, embeddings: DataFrame, is_anchor: Column, config: MiningConfig
    ) -> "_Index":
        label = col("label").cast("string").alias("label")
        rows = embeddings.select(
            vec_id(), label, embedding(), is_anchor.eqNullSafe(True).alias("is_anchor")
        )
        rows = rows.dropna().where(is_finite(col("embedding")))
        row_max_abs = greatest(array_max("embedding"), -array_min("embedding"))
        stats = rows.agg(
            count("*"),
            count_if("is_anchor"),
            F.max(size("embedding")),
            F.max(row_max_abs),
        ).first()
        n_rows, n_anchors, dim, max_abs = (value or 1 for value in stats)
        if max_abs * config.scale + 1 >= math.sqrt(_SCORE_LIMIT / dim):
            raise ValueError(
                f"entries as large as {max_abs} could overflow the scores; lower the scale"
            )
        rotation = random_rotation(dim, config.seed)

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = np.floor(to_matrix(batch["embedding"], dim) * config.scale)
                codes = BitCodes.of(vectors @ rotation)
                columns = {
                    name: batch[name] for name in ("vec_id", "label", "is_anchor")
                }
                columns |= {
                    "vector": to_vectors(vectors.astype(np.int32)),
                    "signs": to_vectors(codes.signs.view("i8")),
                }
                yield pa.record_batch(
                    columns | {"alignment": codes.alignment, "residual": codes.residual}
                )

        deduplicated = rows.groupBy("vec_id").agg(
            F.min(struct("label", "embedding", "is_anchor")).alias("row")
        )
        encoded = deduplicated.select("vec_id", "row.*").mapInArrow(
            encode, f"vec_id long, label string, is_anchor boolean, {_QUANTIZED_SCHEMA}"
        )
        row_blocks, anchor_blocks = (
            math.ceil(n * dim / config.block_entries) for n in (n_rows, n_anchors)
        )
        return cls(materialize(encoded), rotation, row_blocks, anchor_blocks)

    def best(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top `k` rows in each of the anchors' `bands`, from the anchor's label or from all other labels."""
        rotation = self.rotation

        def search(anchor_block: pa.Table, row_block: pa.Table) -> pa.Table:
            results = [
                np.empty((0, 5), np.int64),
                *_search_block(anchor_block, row_block, rotation, k, same_label),
            ]
            return pa.table(list(np.concatenate(results).T), columns)

        def assign_tiles(
            df: DataFrame, id_column: str, partition_column: str, replica_column: str
        ) -> DataFrame:
            n_blocks = {
                "anchor_block": self.anchor_blocks,
                "row_block": self.row_blocks,
            }
            bucketed = df.withColumn(
                partition_column,
                pmod(F.hash(id_column), lit(n_blocks[partition_column])),
            )
            return bucketed.withColumn(
                replica_column,
                explode(sequence(lit(0), lit(n_blocks[replica_column] - 1))),
            )

        columns = ["anchor_id", "band_id", "band_score", "vec_id", "score"]
        tile_keys = ["anchor_block", "row_block"]
        queries = assign_tiles(anchors, "anchor_id", *tile_keys)
        rows = assign_tiles(self.rows, "vec_id", *reversed(tile_keys))
        tiles = queries.groupBy(tile_keys).cogroup(rows.groupBy(tile_keys))
        candidates = tiles.applyInArrow(
            search, ", ".join(f"{name} long" for name in columns)
        )
        rank = row_number().over(
            Window.partitionBy("anchor_id", "band_id").orderBy(desc("score"), "vec_id")
        )
        return candidates.withColumn("rank", rank).where(col("rank") <= k)


def _search_block(
    anchors: pa.Table, rows: pa.Table, rotation: np.ndarray, k: int, same_label: bool
) -> Iterator[np.ndarray]:
    """Yield the top `k` rows of each anchor's bands as matrices of (anchor id, band id, band score, row id, score)."""
    dim = len(rotation)
    ids = rows["vec_id"].to_numpy()
    labels = rows["label"].to_numpy()
    vectors = to_matrix(rows["vector"], dim)
    signs = to_matrix(rows["signs"], math.ceil(dim / 64)).view(np.uint64)
    codes = BitCodes(signs, rows["alignment"].to_numpy(), rows["residual"].to_numpy())
    anchor_labels = anchors["label"].to_numpy()
    queries = to_matrix(anchors["vector"], dim).astype(np.int64)

    for label in np.unique(anchor_labels):
        eligible = np.flatnonzero((labels == label) == same_label)
        row_ids = ids[eligible]
        row_codes = codes[eligible]
        row_vectors = vectors[eligible].astype(np.int64)
        for anchor_index in np.flatnonzero(anchor_labels == label):
            anchor_id = anchors["anchor_id"][anchor_index].as_py()
            bands = anchors["bands"][anchor_index].as_py()
            query = queries[anchor_index]
            scorer = _Scorer(
                row_vectors,
                query,
                *row_codes.estimate(query @ rotation),
                row_ids != anchor_id,
            )
            for band_id, band_score, low, high in bands:
                candidates, scores = scorer.contenders(low, high, k)
                order = np.lexsort((row_ids[candidates], -scores))[:k]
                band_columns = np.broadcast_to(
                    [anchor_id, band_id, band_score], (len(order), 3)
                )
                yield np.column_stack(
                    [band_columns, row_ids[candidates[order]], scores[order]]
                )


class _Scorer:
    """Scores one query against a block of vectors. Scores are cached, and computed only if the bounds require it."""

    def __init__(
        self,
        vectors: np.ndarray,
        query: np.ndarray,
        estimates: np.ndarray,
        radii: np.ndarray,
        allowed: np.ndarray,
    ):
        self._vectors = vectors
        self._query = query
        self._estimates = estimates
        self._lower = estimates - radii
        self._upper = np.where(allowed, estimates + radii, -np.inf)
        self._scores = np.zeros(len(vectors), np.int64)
        self.scored = np.zeros(len(vectors), bool)

    def contenders(self, low: int, high: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate rows scoring in [`low`, `high`] and their scores, including the top `k` and all ties."""
        candidates = np.flatnonzero((self._upper >= low) & (self._lower <= high))
        n_trials = _TRIALS_PER_SLOT * k
        if len(candidates) > n_trials:
            estimates = self._estimates[candidates]
            shortlist = np.argpartition(
                np.abs(estimates - min(high, estimates.max())), n_trials
            )[:n_trials]
            _, scores = self._within(candidates[shortlist], low, high)
            if len(scores) >= k:
                low = np.sort(scores)[-k]
                candidates = candidates[self._upper[candidates] >= low]
        return self._within(candidates, low, high)

    def _within(
        self, rows: np.ndarray, low: int, high: int
    ) -> tuple[np.ndarray, np.ndarray]:
        unscored = rows[~self.scored[rows]]
        self._scores[unscored], self.scored[unscored] = (
            np.einsum("ij,j->i", self._vectors.take(unscored, axis=0), self._query),
            True,
        )
        scores = self._scores[rows]
        in_range = (scores >= low) & (scores <= high)
        return rows[in_range], scores[in_range]
