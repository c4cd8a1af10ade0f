"""Search among embedding vectors.

``nearest`` finds approximate nearest neighbours by an adaptive scan of
dimensions: vectors lie in lists around centres, and inside a probed list the
rotated vectors are read a few columns at a time. A random rotation makes
partial distances good estimates of whole ones, so a hypothesis test gives up a
candidate as soon as its partial distance is too large for the current result.

``largest_products`` finds exact top inner products: vectors are grouped by
length, and each group drops candidates by length alone or by single
coordinates, depending on the cosine that a result there would need.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rareline.sources.tables import load_table

#: Rows that the lists' centres are fitted on, drawn by a hash of the id.
TRAINING_ROWS = 20_000
#: Most lists, and so the size bound of the centres sent to every task.
MOST_LISTS = 4096
#: Vectors that one task searches; longer lists are split.
PART = 20_000
_STEP = 16


def usable(vectors: DataFrame, id_column: str, vector_column: str, zero: bool) -> DataFrame:
    """(id, vector) of the rows that take part: an id, and a vector of the
    table's most common length without null or non-finite components; zero
    vectors only if ``zero``. Rows that share an id count as one, with the
    smallest vector."""
    vector = F.col("vector")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    good = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & (F.size(vector) > 0) & good)
    if not zero:
        rows = rows.where(F.exists(vector, lambda x: x != 0))
    common = rows.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size(vector) == (common.n if common else 0))
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))


def matrix(table: pa.Table) -> np.ndarray:
    """The vectors of an Arrow table as rows."""
    column = table["vector"]
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(table["id"]), -1)


def best(found: DataFrame, k: int, score: Column) -> DataFrame:
    """The first ``k`` rows of each query by ``score``, ties to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(score, "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points**2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres**2).sum(axis=1)


def fit_centres(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Centres of the lists by k-means."""
    rng = np.random.default_rng(11)
    sample = np.unique(sample, axis=0)
    centres = sample[rng.permutation(len(sample))[:lists]]
    for _ in range(rounds):
        nearest_centre = _distances(sample, centres).argmin(axis=1)
        total = np.zeros_like(centres)
        np.add.at(total, nearest_centre, sample)
        count = np.bincount(nearest_centre, minlength=len(centres))
        centres = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], centres)
    return centres


def probes_for(sample: np.ndarray, centres: np.ndarray, k: int, recall: float, tries: int = 500) -> int:
    """Lists to probe so that a share ``recall`` of the ``k`` nearest rows of
    sample vectors, found by comparing all of the sample, lie in them."""
    sample = np.unique(sample, axis=0)
    queries = sample[np.random.default_rng(3).permutation(len(sample))[:tries]]
    near = _distances(queries, sample).argsort(axis=1)[:, 1 : k + 1]
    home = _distances(sample, centres).argmin(axis=1)[near]
    place = _distances(queries, centres).argsort(axis=1).argsort(axis=1)
    ranks = np.take_along_axis(place, home, axis=1)
    return 1 + int(np.quantile(ranks, recall, method="higher")) if ranks.size else len(centres)


def rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(5).normal(size=(size, size)))[0]


def scan(query: np.ndarray, rotated: np.ndarray, k: int, doubt: float = 2.1) -> np.ndarray:
    """Places of the candidates that survive the adaptive scan, the ``k``
    nearest among them. ``doubt`` sets how sure a test must be to give up a
    candidate."""
    size = rotated.shape[1]
    head = min(len(rotated), max(4 * k, 64))
    first = ((rotated[:head] - query) ** 2).sum(axis=1)
    limit = np.partition(first, k - 1)[k - 1] if head >= k else np.inf
    left, partial = np.arange(head, len(rotated)), np.zeros(len(rotated) - head)
    for at in range(0, size, _STEP):
        seen = min(at + _STEP, size)
        partial = partial + ((rotated[left, at:seen] - query[at:seen]) ** 2).sum(axis=1)
        slack = (1 + doubt / math.sqrt(seen)) ** 2 if seen < size else 1 + 1e-9
        keep = partial * (size / seen) <= limit * slack + 1e-12
        left, partial = left[keep], partial[keep]
    return np.concatenate([np.flatnonzero(first <= limit * (1 + 1e-9) + 1e-12), left])


_FOUND = "query_id long, id long, score double"


def _search_list(k: int, members: pa.Table, queries: pa.Table) -> pa.Table:
    rows: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if len(members) and len(queries):
        members = members.sort_by("id")
        ids, points = members["id"].to_numpy(), matrix(members)
        turn = rotation(points.shape[1])
        turned = points @ turn
        for query_id, query in zip(queries["id"].to_numpy(), matrix(queries), strict=True):
            near = scan(query @ turn, turned, k + 1)
            near = near[ids[near] != query_id]
            score = np.sqrt(((points[near] - query) ** 2).sum(axis=1))
            order = np.lexsort((ids[near], score))[:k]
            rows.append((np.full(len(order), query_id), ids[near][order], score[order]))
    columns = [np.concatenate(c) for c in zip(*rows, strict=True)] if rows else [np.zeros(0)] * 3
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], names=["query_id", "id", "score"])


def _blocked(members: DataFrame, queries: DataFrame, count: int) -> tuple[DataFrame, DataFrame]:
    """Deals ``count`` queries into blocks of about ``PART``, so that no task
    holds them all; every block meets all members."""
    blocks = -(-count // PART) or 1
    members = members.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return members, queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    recall: float = 0.97,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest rows by Euclidean distance to each row that
    ``is_query`` (a condition on ``id``) picks, the row itself left out.

    Returns (query_id, rank, id, score). All usable rows are indexed, see
    ``usable``; each query reads its nearest lists, as many as ``recall`` of the
    neighbours took in the training sample, and more where these hold too few
    rows. With ``recall`` 1 only the adaptive scan may miss a neighbour."""
    rows = usable(vectors, id_column, vector_column, zero=False)
    sample = rows.orderBy(F.xxhash64("id")).limit(TRAINING_ROWS).toArrow()
    if not len(sample):
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), "id", F.lit(0.0).alias("score"))
    lists = min(MOST_LISTS, math.ceil(math.sqrt(rows.count())))
    centres = fit_centres(matrix(sample), lists)
    probes = probes_for(matrix(sample), centres, k, recall)

    def assign(batches):
        for batch in batches:
            if len(batch):
                chosen = _distances(matrix(batch), centres).argmin(axis=1).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chosen)], [*batch.schema.names, "list"])

    members = rows.mapInArrow(assign, "id long, vector array<double>, list int")
    held = np.zeros(len(centres), dtype=np.int64)
    for r in members.groupBy("list").count().collect():
        held[r["list"]] = r["count"]
    parts = np.maximum(-(-held // PART), 1)

    def probe(batches):
        for batch in batches:
            if not len(batch):
                continue
            order = _distances(matrix(batch), centres).argsort(axis=1)
            before = np.cumsum(held[order], axis=1) - held[order]
            wanted = (np.arange(len(centres)) < probes) | (before <= k)
            query, place = np.nonzero(wanted)
            chosen = order[query, place]
            query, chosen = np.repeat(query, parts[chosen]), np.repeat(chosen, parts[chosen])
            new = (np.diff(chosen, prepend=-1) != 0) | (np.diff(query, prepend=-1) != 0)
            start = np.maximum.accumulate(np.where(new, np.arange(len(chosen)), 0))
            taken = batch.take(pa.array(query))
            part = (np.arange(len(chosen)) - start).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, pa.array(chosen.astype(np.int32)), pa.array(part)], [*taken.schema.names, "list", "part"]
            )

    sizes = F.array(*(F.lit(int(p)) for p in parts)) if parts.max() > 1 else None
    part = F.lit(0) if sizes is None else F.pmod(F.xxhash64("id"), F.get(sizes, F.col("list"))).cast("int")
    queries = rows.where(is_query).mapInArrow(probe, "id long, vector array<double>, list int, part int")
    members, queries = _blocked(members.withColumn("part", part), queries, rows.where(is_query).count())
    found = (
        members.groupBy("list", "part", "block")
        .cogroup(queries.groupBy("list", "part", "block"))
        .applyInArrow(lambda m, q: _search_list(k, m, q), _FOUND)
    )
    return best(found, k, F.col("score")).select("query_id", "rank", "id", "score")


def products(query: np.ndarray, points: np.ndarray, lengths: np.ndarray, k: int, group: int = 1024) -> np.ndarray:
    """Places of all points that may be among the ``k`` largest products with
    ``query``; ``points`` are sorted by falling length."""
    size = max(float(np.sqrt((query.astype(np.float64) ** 2).sum())), 1e-300)
    focus = np.argsort(-np.abs(query))[:2]
    places, scores = [], np.zeros(0, dtype=np.int64)
    for at in range(0, len(points), group):
        longest = lengths[at]
        chosen = np.arange(at, min(at + group, len(points)))
        if len(scores) >= k:
            least = np.partition(scores, len(scores) - k)[len(scores) - k]
            if least > size * longest * (1 + 1e-9):
                break
            cosine = least / max(size * longest, 1e-300)
            if cosine > 0.3:
                # A unit vector this close to the query has coordinates near the query's.
                for f in focus:
                    own = query[f] / size
                    reach = math.sqrt(max(0.0, 1 - cosine**2) * max(0.0, 1 - own**2)) + 1e-9
                    at_f = points[chosen, f] / np.maximum(lengths[chosen], 1e-300)
                    # Shorter vectors need a larger cosine, so the group's serves all.
                    chosen = chosen[(at_f >= own * cosine - reach) if own > 0 else (at_f <= own * cosine + reach)]
            elif least > 0:
                chosen = chosen[size * lengths[chosen] * (1 + 1e-9) >= least]
        if len(chosen):
            places.append(chosen)
            scores = np.concatenate([scores, points[chosen] @ query])
            if len(scores) > 4 * group:
                scores = np.partition(scores, len(scores) - k)[len(scores) - k :]
    return np.concatenate(places) if places else np.zeros(0, dtype=np.int64)


_PRODUCTS = "query_id long, id long, score long"


def _search_group(k: int, members: pa.Table, queries: pa.Table) -> pa.Table:
    rows: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if len(members) and len(queries):
        ids, points = members["id"].to_numpy(), matrix(members).astype(np.int64)
        lengths = np.sqrt((points.astype(np.float64) ** 2).sum(axis=1))
        order = np.lexsort((ids, -lengths))
        ids, points, lengths = ids[order], points[order], lengths[order]
        for query_id, query in zip(queries["id"].to_numpy(), matrix(queries).astype(np.int64), strict=True):
            near = products(query, points, lengths, k + 1)
            near = near[ids[near] != query_id]
            score = points[near] @ query
            top = np.lexsort((ids[near], -score))[:k]
            rows.append((np.full(len(top), query_id), ids[near][top], score[top]))
    columns = [np.concatenate(c) for c in zip(*rows, strict=True)] if rows else [np.zeros(0)] * 3
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "id", "score"])


def largest_products(
    vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` rows with the largest inner product to each row that
    ``is_query`` (a condition on ``id``) picks, the row itself left out.

    Exact for vectors of whole numbers whose products fit 64 bits. Returns
    (query_id, rank, id, score); see ``usable`` for the rows that take part.
    Every query meets every group of vectors, both in blocks of ``PART``."""
    rows = usable(vectors, id_column, vector_column, zero=True)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    # Lengths within a group differ by a factor of 2 ** (1 / 4) at most.
    members = rows.withColumn("group", F.when(length > 0, F.floor(4 * F.log2(length))).otherwise(-(10**6)).cast("int"))
    groups = [(r.group, i) for r in members.groupBy("group").count().collect() for i in range(-(-r["count"] // PART))]
    if not groups:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), "id", F.lit(0).cast("long").alias("score"))
    parts = vectors.sparkSession.createDataFrame(groups, "group int, part int")
    counts = F.broadcast(parts.groupBy("group").agg(F.count(F.lit(1)).alias("parts")))
    members = members.join(counts, "group").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    queries = rows.where(is_query).toDF("id", "vector").crossJoin(F.broadcast(parts))
    members = members.select("id", "vector", "group", "part")
    members, queries = _blocked(members, queries, rows.where(is_query).count())
    found = (
        members.groupBy("group", "part", "block")
        .cogroup(queries.groupBy("group", "part", "block"))
        .applyInArrow(lambda m, q: _search_group(k, m, q), _PRODUCTS)
    )
    return best(found, k, F.desc("score")).select("query_id", "rank", "id", "score")


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    found = nearest(load_table(spark, folder, "embeddings"), F.col("id") % 100 == 0)
    return found.withColumnRenamed("id", "vec_id")


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector, components
    taken as whole 256ths."""
    vectors = load_table(spark, folder, "embeddings").select(
        "vec_id", F.transform("embedding", lambda x: _whole(x)).alias("embedding")
    )
    return largest_products(vectors, F.col("id") % 50 == 0).withColumnRenamed("id", "vec_id")


def _whole(x: Column) -> Column:
    """floor(256 * x); non-finite values stay as they are."""
    x = x.cast("double")
    return F.when(F.abs(x) < float("inf"), F.floor(256 * x).cast("double")).otherwise(x)
