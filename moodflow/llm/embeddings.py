"""Near-duplicate embeddings by product quantisation.

Unit vectors fall into inverted lists by their nearest coarse centroid.  What
is left after subtracting it is cut into subspaces, and each part is stored as
the number of its nearest codeword.  A query's distance to a coded vector is a
sum of table entries, one for each subspace.

There are about as many lists as a list has vectors of one label, so a search
looks at a small share of a large table.  A list is probed if a vector at the search
radius, in one of nearly all directions, could lie on its side of the plane
between the two centroids.  Of two vectors in different lists only the one in
the lower list searches for the other.  A coded vector goes on to the exact
cosine whenever its table distance is within the radius plus its own coding
error, so nothing in a probed list is missed.

Equal vectors are searched once and count as often as they occur.  Long lists
are cut into blocks, so no task gets a whole one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.llm.components import components
from moodflow.llm.tables import table, written
from moodflow.session import ship_package

MIN_COSINE = 0.93
# Largest number of vectors that the centroids and codewords are fitted on.
MAX_SAMPLE = 10_000
# Fewest and most inverted lists.
LISTS = (16, 512)
# How far the way to a neighbour may point at another list, in standard
# deviations for a random direction.  With 3, no link was missed on 10,000
# vectors in 64 dimensions with 57,000 links, in 16 to 256 lists.
DEVIATIONS = 3.0
SUBSPACES = 8
CODEWORDS = 64
# Vectors of a list, and queries to it, that are compared in one group.
BLOCK = 2000


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of a and b."""
    return np.maximum((a**2).sum(1)[:, None] - 2 * a @ b.T + (b**2).sum(1), 0)


def _centroids(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's k-means; fewer centroids if there are fewer distinct rows."""
    distinct = np.unique(rows, axis=0)
    centers = distinct[np.random.default_rng(0).permutation(len(distinct))[:k]].copy()
    for _ in range(rounds):
        nearest = _squared(rows, centers).argmin(1)
        count = np.bincount(nearest, minlength=len(centers))
        total = np.zeros_like(centers)
        np.add.at(total, nearest, rows)
        centers[count > 0] = total[count > 0] / count[count > 0, None]
    return centers


@dataclass
class Codebook:
    """Coarse centroids, and for each subspace its columns and codewords."""

    coarse: np.ndarray
    parts: list[np.ndarray]
    words: list[np.ndarray]

    @classmethod
    def fit(cls, rows: np.ndarray, lists: int) -> "Codebook":
        coarse = _centroids(rows, lists)
        rest = rows - coarse[_squared(rows, coarse).argmin(1)]
        parts = [p for p in np.array_split(np.arange(rows.shape[1]), SUBSPACES) if len(p)]
        return cls(coarse, parts, [_centroids(rest[:, p], CODEWORDS) for p in parts])

    def encode(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codewords and coding error of each row."""
        own = _squared(rows, self.coarse).argmin(1)
        rest = rows - self.coarse[own]
        codes = np.stack([_squared(rest[:, p], w).argmin(1) for p, w in zip(self.parts, self.words, strict=True)], 1)
        error = sum(((rest[:, p] - w[codes[:, m]]) ** 2).sum(1) for m, (p, w) in enumerate(zip(self.parts, self.words, strict=True)))
        return own, codes.astype(np.uint8), np.sqrt(error)

    def probes(self, rows: np.ndarray, radius: float) -> np.ndarray:
        """Which lists, from its own on, are to be searched for vectors within ``radius`` of each row."""
        far = _squared(rows, self.coarse)
        own = far.argmin(1)
        apart = np.sqrt(_squared(self.coarse, self.coarse))[own]
        reach = radius * min(1.0, DEVIATIONS / np.sqrt(rows.shape[1]))
        near = far - far.min(1)[:, None] <= 2 * apart * reach + 1e-6
        return near & (np.arange(len(self.coarse)) >= own[:, None])

    def distances(self, rows: np.ndarray, list_: int, codes: np.ndarray) -> np.ndarray:
        """Distances from each row to the coded vectors of one list."""
        rest = rows - self.coarse[list_]
        total = np.zeros((len(rows), len(codes)))
        for m, (p, w) in enumerate(zip(self.parts, self.words, strict=True)):
            total += _squared(rest[:, p], w)[:, codes[:, m]]
        return np.sqrt(total)


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(1)[:, None]  # keeps the squares of very large and very small numbers in range
    return rows / np.sqrt((rows**2).sum(1))[:, None]


def _forest(hits: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as the hits do: each node with the least one it can reach."""
    a, b, none = left.copy(), right.copy(), np.iinfo(np.int64).max
    while True:
        new_a = np.minimum(a, np.where(hits, b, none).min(1, initial=none))
        new_b = np.minimum(b, np.where(hits, new_a[:, None], none).min(0, initial=none))
        if (new_a == a).all() and (new_b == b).all():
            break
        a, b = new_a, new_b
    nodes, least = np.concatenate([left, right]), np.concatenate([a, b])
    return nodes[nodes != least], least[nodes != least]


def _search(nodes: DataFrame, books: dict[int, Codebook], min_cosine: float) -> DataFrame:
    """Partial results of comparing blocks: ``node, n`` links of a node, or ``node, least`` for groups."""
    radius = float(np.sqrt(2 - 2 * min_cosine)) + 1e-6
    shared = nodes.sparkSession.sparkContext.broadcast(books)

    def place(frames):
        for frame in frames:
            for size, some in frame.groupby(frame["vector"].map(len)):
                book, rows = shared.value.get(size), _unit(some["vector"])
                if book is None:  # no vector of this length was sampled: all are in one list, coded as zero
                    book = Codebook(np.zeros((1, size)), [np.arange(size)], [np.zeros((1, size))])
                own, codes, error = book.encode(rows)
                some = some.assign(size=size, codes=[c.tobytes() for c in codes], error=error)
                yield some.assign(list=own, home=own, query=False)
                row, list_ = np.nonzero(book.probes(rows, radius))
                yield some.iloc[row].assign(list=list_, home=own[row], query=True)

    schema = "node long, label int, vector array<float>, n long, size int, codes binary, error double, list int, home int, query boolean"
    placed = nodes.mapInPandas(place, schema.replace("label int", f"label {nodes.schema['label'].dataType.simpleString()}"))
    placed = written(placed, "lists")
    key = ["label", "size", "list"]
    blocks = placed.groupBy(*key).agg(
        F.ceil(F.count(F.when(~F.col("query"), 1)) / BLOCK).alias("blocks"),
        F.ceil(F.count(F.when(F.col("query"), 1)) / BLOCK).alias("query_blocks"),
    ).where("blocks > 0 and query_blocks > 0")
    rows = placed.join(blocks, key)
    at = F.pmod(F.xxhash64("node"), F.when(F.col("query"), F.col("query_blocks")).otherwise(F.col("blocks")))
    others = F.when(F.col("query"), F.col("blocks")).otherwise(F.col("query_blocks"))
    rows = rows.withColumn("at", at).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), others - 1)))
    rows = rows.withColumn("block", F.when(F.col("query"), F.col("other")).otherwise(F.col("at")))
    rows = rows.withColumn("query_block", F.when(F.col("query"), F.col("at")).otherwise(F.col("other")))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        queries, index = frame[frame["query"]], frame[~frame["query"]]
        if queries.empty or index.empty:
            return pd.DataFrame({"node": [], "n": [], "least": []})
        size, list_ = int(frame["size"].iloc[0]), int(frame["list"].iloc[0])
        book = shared.value.get(size) or Codebook(np.zeros((1, size)), [np.arange(size)], [np.zeros((1, size))])
        q, x = _unit(queries["vector"]), _unit(index["vector"])
        codes = np.stack([np.frombuffer(c, np.uint8) for c in index["codes"]])
        reach = radius + index["error"].to_numpy()
        ids, own, times = queries["node"].to_numpy(), index["node"].to_numpy(), index["n"].to_numpy()
        # A pair in two lists is found from one side only and counts for both.
        away, weight = queries["home"].to_numpy() != list_, queries["n"].to_numpy()
        counts, links, found = [], [], np.zeros(len(x), np.int64)
        for start in range(0, len(q), 256):
            some = slice(start, start + 256)
            near = book.distances(q[some], list_, codes) <= reach
            columns = np.flatnonzero(near.any(0))
            hits = near[:, columns] & (q[some] @ x[columns].T >= min_cosine)
            hits &= ids[some][:, None] != own[columns]
            counts.append(hits @ times[columns])
            found[columns] += (weight[some] * away[some]) @ hits
            links.append(_forest(hits, ids[some], own[columns]))
        ids, total = np.concatenate([ids, own]), np.concatenate([*counts, found])
        node, least = (np.concatenate(side) for side in zip(*links, strict=True))
        counted = pd.DataFrame({"node": ids[total > 0], "n": total[total > 0], "least": None})
        return pd.concat([counted, pd.DataFrame({"node": node, "n": 0, "least": least})]).astype({"least": "Int64"})

    return rows.groupBy(*key, "block", "query_block").applyInPandas(compare, "node long, n long, least long")


def near_duplicate_vectors(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Link vectors of equal label and length whose cosine is at least ``min_cosine``.

    No other pair is linked.  Pairs far apart for a link may be missed, very
    rarely (see ``DEVIATIONS``).

    Returns a row per input row: the id, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest id reachable by links) and
    ``kept``, true for that row.  A vector that is null, empty, zero, or has a
    null or non-finite number in it, and one with a null label or id, has no
    links and is kept.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(
        F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(embedding).cast("array<float>").alias("vector")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    key = [F.xxhash64("label", "vector"), F.xxhash64(F.lit(1), "vector", "label")]
    rows = rows.withColumn("a", F.when(usable, key[0])).withColumn("b", F.when(usable, key[1]))
    one = F.min_by(F.struct("label", "vector"), "vec_id").alias("one")
    nodes = rows.where("a is not null").groupBy("a", "b").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("n"), one)
    nodes = written(nodes.select("a", "b", "node", "one.label", "one.vector", "n"), "vectors")
    sample = nodes.orderBy(F.xxhash64("node"), "node").limit(MAX_SAMPLE).select("vector").toPandas()["vector"]
    # Vectors are compared within a label, so the largest label decides.
    largest = nodes.groupBy("label").count().agg(F.coalesce(F.max("count"), F.lit(1))).first()[0]
    lists = int(np.clip(2 ** round(np.log2(largest) / 2), *LISTS))
    books = {size: Codebook.fit(_unit(some), lists) for size, some in sample.groupby(sample.map(len))}
    found = written(_search(nodes.select("node", "label", "vector", "n"), books, min_cosine), "found")
    counts = found.groupBy("node").agg(F.sum("n").alias("others"))
    groups = components(found.where("least is not null").select("node", "least"))
    result = nodes.select("a", "b", "node", "n").join(counts, "node", "left").join(groups, "node", "left")
    result = result.select(
        "a", "b", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node").alias("component"),
    )
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id", "a", "b").join(result, ["a", "b"], "left").select(
        F.col("vec_id").alias(vec_id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates among all embeddings."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))
