"""N-gram Jaccard join: documents whose sets of word shingles are nearly equal, and their groups.

Two sets with a Jaccard similarity of at least ``t`` differ in few members, so under *any* order of
all shingles they must share most of the first ones. Each set is therefore indexed by the rarest of
its first members, and a set whose first members are mostly its own needs no index at all. This is
done under two orders, from both ends of the hash order, the second for those left by the first.
Documents that share an index token, directly or through others of about their size, form a
candidate group; only documents in the same group under both orders are compared. Groups are
compared in blocks, each document's shingles being counted against a whole block at once, so that
no pair is ever written. In a group of several blocks all are first compared with one document, its
centre; those linked with it need no comparison among themselves. Equal sets are joined by a digest
first.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from platter.llm.common import per_text, table
from platter.operators.graph import connected_components
from platter.session import stored

PERCENT = 90
#: One in so many members of a set must be shared within its first ones. Fewer make the first part
#: longer and the filter stricter: a shared passage alone then makes no candidates.
_SPARE = 8
#: Shingles for each document that a block has room for; blocks of longer texts hold fewer of them.
_ROOM = 2000
_SIGNATURE = pa.struct([("n_shingles", pa.int64()), ("digest", pa.binary()), ("low", pa.list_(pa.int64()))])


def shingles(text: str | None, width: int = 3) -> set[tuple[bytes, ...]]:
    """Distinct runs of ``width`` lower-cased words; a shorter text is one run, a wordless one none."""
    words = (text or "").encode().lower().split()
    if len(words) < width:
        return {tuple(words)} if words else set()
    return set(zip(*(words[i:] for i in range(width))))


def _hashes(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.int64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashed[i : len(words) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed.view(np.int64))


def _first(n, percent: int):
    """How many first members of a set of ``n``, under any order, hold ``1 + n // _SPARE`` of what a linked set shares."""
    return n - -(-percent * n // 100) + 1 + n // _SPARE


def signature(width: int, percent: int):
    """Column function: set size, digest of the set, and its first members in hash order."""

    def sign(text: str | None) -> dict:
        hashes = _hashes(text, width)
        n = len(hashes)
        if not n:
            return {"n_shingles": 0, "digest": None, "low": []}
        return {"n_shingles": n, "digest": blake2b(hashes.tobytes(), digest_size=16).digest(), "low": hashes[: _first(n, percent)]}

    return per_text(sign, _SIGNATURE)


def _whole(column: Column) -> Column:
    return F.floor(column).cast("long")


def _index(sets: DataFrame, percent: int) -> DataFrame:
    """``(token, id, n)``: for each set its rarest first members that occur in other sets too.

    Of the ``first`` members at least ``s`` are shared with any linked set, so one of those lies
    among the ``first - s + 1`` rarest. Members of one set only count but need no row.
    """
    tokens = sets.select("id", "n", F.explode("first").alias("token"))
    frequency = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    by_set = Window.partitionBy("id")
    ranked = tokens.join(frequency, "token").select(
        "token",
        "id",
        "n",
        F.row_number().over(by_set.orderBy("sets", "token")).alias("rank"),
        F.count(F.lit(1)).over(by_set).alias("common"),
    )
    n = F.col("n")
    least = _whole((n * percent + 99) / 100)  # size of the smallest linked set
    first = n - least + 1 + _whole(n / _SPARE)
    rarest = first - _whole(least / _SPARE)
    return ranked.where(F.col("rank") + (first - F.col("common")) <= rarest).select("token", "id", "n")


def _band(percent: int) -> Column:
    """Size class of a set of ``n``; linked sets lie in one class or in neighbouring ones."""
    return _whole(F.log("n") / float(np.log(100 / percent)))


def _candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """``(zone, id, group)``: documents joined by index tokens, among documents of about one size.

    Zone ``z`` holds the sets of size bands ``z - 1`` and ``z``.
    """
    band = _band(percent)
    rows = _index(sets, percent).select("token", "id", F.explode(F.array(band, band + 1)).alias("zone"))
    rows = stored(rows.select("token", F.struct("zone", "id").alias("member")), "index")
    leaders = rows.groupBy("token", "member.zone").agg(F.min("member").alias("leader"), F.count(F.lit(1)).alias("size"))
    leaders = leaders.where("size > 1").select("token", "zone", "leader")
    edges = rows.withColumn("zone", F.col("member.zone")).join(leaders, ["token", "zone"]).select("member", "leader").distinct()
    return connected_components(stored(edges, "pairs"), "member", "leader").select("node.zone", "node.id", F.col("component.id").alias("group"))


def _enough(both: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these sizes that share so many members are linked."""
    return 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)


def _links_in_block(percent: int):
    """Function of one block of documents: an edge from each linked document to the first of its component."""

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["id"].to_numpy()
        sets = rows["members"].to_list()
        sizes = np.array([len(x) for x in sets])
        members, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        _, token, times = np.unique(members, return_inverse=True, return_counts=True)
        shared = times[token] > 1
        _, token = np.unique(token[shared], return_inverse=True)  # in hash order, so every strip is a fair sample
        owner = owner[shared]
        order = np.argsort(token, kind="stable")
        token, owner = token[order], owner[order]
        alive = np.arange(len(sets))
        both, left = np.zeros((len(sets),) * 2, np.float32), np.bincount(owner, minlength=len(sets)).astype(np.float32)
        for start in range(0, token[-1] + 1 if len(token) else 0, 1024):  # a bounded strip of tokens at a time
            cut = slice(*np.searchsorted(token, [start, start + 1024]))
            strip = np.zeros((len(sets), 1024), np.float32)
            strip[owner[cut], token[cut] - start] = 1
            strip = strip[alive]
            both += strip @ strip.T
            left -= strip.sum(axis=1)
            # Documents that can no longer reach the limit with any other, whatever is left, are done.
            may = _enough(both + np.minimum(left[:, None], left[None, :]), sizes[alive], percent)
            np.fill_diagonal(may, False)
            open_rows = may.any(axis=1)
            if not open_rows.any():
                return pd.DataFrame({"a": ids[:0], "b": ids[:0]})
            if open_rows.mean() < 0.9:
                alive, both, left = alive[open_rows], both[np.ix_(open_rows, open_rows)], left[open_rows]
        linked = _enough(both, sizes[alive], percent)
        ids, sets = ids[alive], alive
        first = np.full(len(sets), -1)
        for i in range(len(sets)):
            reached = np.zeros(len(sets), bool)
            reached[i] = first[i] < 0
            front = reached
            while front.any():
                front = linked[front].any(axis=0) & ~reached
                reached = reached | front
            first[reached] = i
        return pd.DataFrame({"a": ids[first], "b": ids})[first != np.arange(len(sets))]

    return link


def _set_groups(sets: DataFrame, texts: DataFrame, width: int, percent: int, block: int) -> DataFrame:
    """``(node, component)`` of the different sets that have a link."""
    low = stored(_candidate_groups(sets.select("id", "n", F.col("low").alias("first")), percent), "candidates")
    members_of = per_text(lambda text: _hashes(text, width), pa.list_(pa.int64()))
    left = stored(texts.join(low.select("id").distinct(), "id").select("id", members_of("text").alias("members")), "members")
    n = F.size("members").cast("long")
    first = (n - _whole((n * percent + 99) / 100) + 1 + _whole(n / _SPARE)).cast("int")
    last = left.select("id", n.alias("n"), F.slice("members", -first, first).alias("first"))
    high = _candidate_groups(last, percent).withColumnRenamed("group", "other")
    members = stored(low.join(high, ["zone", "id"]), "candidates")
    key = ["zone", "group", "other"]
    # A group of the lower band alone is compared in that band's own zone.
    upper = F.max(F.col("band") == F.col("zone"))
    banded = members.join(sets.select("id", "n", _band(percent).alias("band")), "id")
    sizes = banded.groupBy(*key).agg(_blocks(F.lit(True), block).alias("blocks"), F.min("id").alias("centre"), upper.alias("upper"), F.count(F.lit(1)).alias("size"))
    sizes = sizes.where("size > 1 and upper").drop("upper", "size")
    groups = stored(banded.join(sizes, key).select("id", "n", *key, "blocks", "centre"), "groups")
    placed = _near_centre(groups.where("blocks > 1"), left, key, percent)
    dealt = groups.where("blocks = 1").select("id", F.xxhash64(*key).alias("work")).unionByName(_dealt(placed, key, block))
    edges = texts.select(F.col("id").alias("a"), F.col("id").alias("b")).schema
    compared = stored(dealt, "dealt").join(left, "id").groupBy("work").applyInPandas(_links_in_block(percent), edges)
    central = placed.where("near and id <> centre").select(F.col("centre").alias("a"), F.col("id").alias("b"))
    return connected_components(stored(compared.unionByName(central), "links"), "a", "b")


def _blocks(chosen: Column, block: int) -> Column:
    """Aggregate: into how many blocks the chosen documents of a group go, by their number and their shingles."""
    size, shingles = F.count(F.when(chosen, 1)), F.coalesce(F.sum(F.when(chosen, F.col("n"))), F.lit(0))
    return F.least(size, F.ceil(F.greatest(size / block, shingles / (block * _ROOM)))).cast("int")


def _near_centre(groups: DataFrame, left: DataFrame, key: list[str], percent: int) -> DataFrame:
    """``groups`` with ``near``: whether a document is linked with its group's centre, or is the centre."""
    centres = groups.select(*key, F.col("centre").alias("id")).distinct().join(left, "id").select(*key, F.col("members").alias("_central"))
    both = F.size(F.array_intersect("members", "_central"))
    near = 100 * both >= percent * (F.size("members") + F.size("_central") - both)
    return stored(groups.join(left, "id").join(centres, key).select("id", "n", *key, "centre", near.alias("near")), "centres")


def _dealt(placed: DataFrame, key: list[str], block: int) -> DataFrame:
    """``(id, work)`` for groups of several blocks, so that every pair with a far document meets in some block.

    Documents near the centre are in one component already and are not compared with each other. A
    large group of copies so costs little more than its size, not the square of it.
    """
    sides = placed.groupBy(*key).agg(_blocks(~F.col("near"), block).alias("far"), _blocks(F.col("near"), block).alias("close"))
    own = F.pmod(F.xxhash64("id"), F.when(F.col("near"), F.col("close")).otherwise(F.col("far"))).cast("int")
    upto = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    pair = lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    with_far = F.transform(upto("far"), lambda i: F.when(F.col("near"), pair(i, -1 - F.col("own"))).otherwise(pair(F.least("own", i), F.greatest("own", i))))
    with_close = F.when(F.col("near"), F.array().cast("array<struct<a:int,b:int>>")).otherwise(F.transform(upto("close"), lambda i: pair(F.col("own"), -1 - i)))
    met = placed.join(sides.where("far > 0"), key).withColumn("own", own).select("id", *key, F.explode(F.concat(with_far, with_close)).alias("met"))
    return met.select("id", F.xxhash64(*key, "met").alias("work"))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, percent: int = PERCENT, block: int = 1000
) -> DataFrame:
    """``(id, n_shingles, component_id)``: set size and the smallest id reachable over links.

    Texts link when their shingle sets have a Jaccard similarity of at least ``percent`` / 100.
    Null and wordless texts have no set and stand alone. Ids must be unique and not null. At most
    about ``2 * block`` documents are compared in one task at a time, fewer when they are long.
    """
    sign = signature(width, percent)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = stored(texts.select("id", sign("text").alias("s")).select("id", "s.*"), "signatures")
    # Only the ids of copies are moved to leave one document of each set, not the shingles.
    firsts = stored(signed.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("first")), "firsts")
    copies = stored(signed.select("id", "digest").join(firsts, "digest").where("id <> first").select("id"), "copies")
    sets = signed.where("n_shingles > 0").select("id", F.col("n_shingles").alias("n"), "low").join(copies, "id", "left_anti")
    groups = _set_groups(sets, texts, width, percent, block)
    named = firsts.join(groups, F.col("first") == F.col("node"), "left")
    named = named.select("digest", F.coalesce("component", "first").alias("component"))
    return signed.select("id", "n_shingles", "digest").join(named, "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id")
    )


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of distinct 3-word shingles and its group of near copies (90%)."""
    return near_duplicate_groups(table(spark, data_dir, "documents"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with one document, the one of smallest id, of each group of near copies; columns unchanged.

    Near copies share 80% of their 5-word shingles, so that lightly edited copies go as well.
    """
    groups = near_duplicate_groups(docs, width=5, percent=80)
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
