"""Exact search for the highest inner products in a forest of M-trees."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopworks.llm.tables import stored

PAGE_SCHEMA = (
    "tree long, page long, parent long, leaf boolean, to_parent double, radius double, norm double, centre binary, "
    "ids binary, vectors binary, distances binary"
)


def _distances(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - centre) ** 2).sum(axis=1))


def _matrix(vectors: Iterable[np.ndarray], width: int) -> np.ndarray:
    """The vectors as rows of ``width`` columns: shorter ones end in zeros, which add nothing to a product."""
    vectors = list(vectors)
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector[:width]
    return rows


def _pages(tree: int, ids: np.ndarray, vectors: np.ndarray, size: int, fanout: int) -> Iterator[tuple]:
    """The pages of one tree, each after its parent; page 0 is the root. Leaves are in the order of ids."""
    waiting, page = [(-1, np.argsort(ids, kind="stable"), None)], 0
    while waiting:
        parent, members, above = waiting.pop()
        own = vectors[members]
        centre = own[np.argmin(_distances(own, own.mean(axis=0)))]
        away = _distances(own, centre)
        leaf = len(members) <= size
        yield (
            tree, page, parent, leaf, 0.0 if above is None else float(np.sqrt(((centre - above) ** 2).sum())), float(away.max()),
            float((own**2).sum(axis=1).max()), centre.tobytes(),
            *((x.tobytes() if leaf else b"") for x in (ids[members], own, away)),
        )
        if not leaf:
            # Members go to the nearest of some spread-out pivots; equal vectors can't be told apart, so they are cut by count.
            count = min(fanout, -(-len(members) // size))
            pivots = own[np.argsort(away, kind="stable")[np.linspace(0, len(own) - 1, count).astype(int)]]
            nearest = np.argmin(((own**2).sum(axis=1)[:, None] - 2 * own @ pivots.T) + (pivots**2).sum(axis=1), axis=1)
            parts = [members[nearest == i] for i in range(count)]
            if max(map(len, parts)) == len(members):
                parts = np.array_split(members, -(-len(members) // size))
            waiting += [(page, x, centre) for x in parts if len(x)]
        page += 1


def build_index(vectors: DataFrame, key: str, vector: str, tree_rows: int = 8192, page_rows: int = 512, fanout: int = 16) -> DataFrame:
    """Deal the vectors into M-trees of about ``tree_rows`` and store the trees' pages, one row for each.

    A page has a centre, the covering radius around it, the distance to its parent's centre and the largest
    squared norm below it; a leaf also has up to ``page_rows`` vectors with their distances to the centre.
    Rows are dealt by their place in the table, so equal vectors and repeated keys spread over all trees.
    """
    trees = max(1, -(-vectors.count() // tree_rows))
    dealt = vectors.select(
        F.col(key).alias("id"), F.col(vector).alias("v"), F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(trees)).alias("tree")
    )

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        found = _pages(int(rows["tree"].iloc[0]), rows["id"].to_numpy(np.int64), _matrix(rows["v"], rows["v"].map(len).max()), page_rows, fanout)
        return pd.DataFrame(found, columns=[x.split()[0] for x in PAGE_SCHEMA.split(", ")])

    return stored(dealt.groupBy("tree").applyInPandas(build, PAGE_SCHEMA), "m-trees")


class _Tree:
    """The pages of one M-tree, read back for searching."""

    def __init__(self, pages: pd.DataFrame) -> None:
        self.children: dict[int, list[int]] = {}
        pages = pages.sort_values("page", ignore_index=True).astype({"page": int, "parent": int, "leaf": bool})
        for page, parent in zip(pages["page"], pages["parent"]):
            self.children.setdefault(parent, []).append(page)
        self.to_parent, self.radius, self.norm = (pages[c].to_numpy() for c in ("to_parent", "radius", "norm"))
        self.centres = np.stack([np.frombuffer(x) for x in pages["centre"]])
        width = self.centres.shape[1]
        self.leaves = {
            page: (np.frombuffer(i, np.int64), np.frombuffer(v).reshape(-1, width), np.frombuffer(d))
            for page, leaf, i, v, d in zip(pages["page"], pages["leaf"], pages["ids"], pages["vectors"], pages["distances"]) if leaf
        }
        self.children = {p: np.array(c) for p, c in self.children.items()}

    def search(self, keys: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each query's ``k`` best vectors of another id than its key: query numbers, ids and scores.

        For a page at distance d, no vector is nearer than d minus the radius, which bounds its inner product
        by (|query|² + |vector|² - distance²) / 2. Every query opens its page of the highest bound next, until
        none of its bounds reaches its k-th score; queries that open the same page do so together. Distances
        to the parent or centre that are stored with pages and vectors rule many out before any is computed.
        """
        n, pages = len(queries), len(self.radius)
        own = (queries**2).sum(axis=1)
        bounds, away = np.full((n, pages), -np.inf), np.zeros((n, pages))
        bounds[:, 0], away[:, 0] = np.inf, _distances(queries, self.centres[0])
        best = np.full((n, k), -np.inf)
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def bound(rows: np.ndarray, norm: np.ndarray, least: np.ndarray) -> np.ndarray:
            squares = own[rows, None] + norm
            return (squares - np.maximum(least, 0) ** 2) / 2 + 1e-3 + 1e-9 * squares  # room for rounding; scores are integers

        while True:
            opened = bounds.argmax(axis=1)
            highest = bounds[np.arange(n), opened]
            active = np.flatnonzero((highest > -np.inf) & (highest >= best.min(axis=1)))
            if not len(active):
                break
            bounds[active, opened[active]] = -np.inf
            for page in np.unique(opened[active]).tolist():
                rows = active[opened[active] == page]
                floor, at = best[rows].min(axis=1)[:, None], away[rows, page, None]
                if page in self.leaves:
                    ids, vectors, distances = self.leaves[page]
                    needed = (bound(rows, self.norm[page], np.abs(at - distances)) >= floor).any(axis=0)
                    ids = ids[needed]
                    scores = queries[rows] @ vectors[needed].T
                    scores[ids == keys[rows, None]] = -np.inf
                    best[rows] = np.partition(np.concatenate([best[rows], scores], axis=1), -k, axis=1)[:, -k:]
                    floor = best[rows].min(axis=1)[:, None]
                    ties = scores == floor  # of a page's equal scores, the k smallest ids are enough
                    kept = ((scores > floor) | ties & (ties.cumsum(axis=1) <= k)) & (scores > -np.inf)
                    row, column = np.nonzero(kept)
                    found.append((rows[row], ids[column], scores[row, column]))
                else:
                    below = self.children[page]
                    near = bound(rows, self.norm[below], np.abs(at - self.to_parent[below]) - self.radius[below]) >= floor
                    below = below[near.any(axis=0)]
                    cells, centres = np.ix_(rows, below), self.centres[below]
                    squares = own[rows, None] + (centres**2).sum(axis=1) - 2 * queries[rows] @ centres.T
                    away[cells] = np.sqrt(np.maximum(squares, 0))
                    bounds[cells] = bound(rows, self.norm[below], away[cells] - self.radius[below])
        query, ids, scores = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        first = np.arange(len(query)) - np.searchsorted(query, query) < k
        return query[first], ids[first], scores[first].astype(np.int64)


def top_inner_products(index: DataFrame, queries: DataFrame, key: str, vector: str, k: int, block_rows: int = 4096) -> DataFrame:
    """The ``k`` rows of ``index`` with the highest inner product to each query, except the query's own id.

    Each tree is read once, by one task, and the queries stream past it in blocks; a task holds one tree and one
    block. Vectors must hold integers, so that scores are exact. Vectors of different lengths are compared as if the
    shorter one ended in zeros. Ties go to the smaller id.
    An id that repeats among the queries is asked once, with the least of its vectors; in the index, each row
    counts.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; fewer than ``k`` rows for a query if
    there are fewer vectors. Empty tables give an empty result.
    """
    trees = index.agg(F.coalesce(F.max("tree"), F.lit(0)) + 1).first()[0]
    asked = queries.groupBy(F.col(key).alias("id")).agg(F.min(vector).alias("query")).withColumn(
        "tree", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(trees - 1).cast("long"))))
    # In each partition, the pages of a tree come before its queries. No id is null, as pandas would round the others then.
    rows = index.withColumn("id", F.lit(0).cast("long")).unionByName(asked, allowMissingColumns=True)
    ordered = rows.repartitionById(trees, F.col("tree").cast("int")).sortWithinPartitions("tree", F.asc_nulls_last("page"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, pages, tree = None, [], None
        for batch in batches:
            for current, part in batch.groupby("tree"):
                if current != number:
                    number, pages, tree = current, [], None
                asking = part["page"].isna()
                if not asking.all():
                    pages.append(part[~asking])
                part = part[asking]
                if not len(part) or not pages:
                    continue
                tree = tree or _Tree(pd.concat(pages))
                for start in range(0, len(part), block_rows):
                    block = part.iloc[start : start + block_rows]
                    keys = block["id"].to_numpy(np.int64)
                    query, ids, scores = tree.search(keys, _matrix(block["query"], tree.centres.shape[1]), k)
                    yield pd.DataFrame({"query_id": keys[query], "vec_id": ids, "score": scores})

    hits = ordered.mapInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
