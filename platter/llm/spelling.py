"""Group spelling variants: words that differ by one letter from a much more frequent word.

The letters before and after each place of a word are nodes of two tries, one read forwards and one
read backwards. All nodes are numbered. Two words differ by one letter exactly if some pair (node
before, node after) is the same for both when a letter is skipped in one or in each of them. So one
grouping by pairs of integers finds all neighbours, without comparing words and without candidates
to check. A group holds at most one whole word and one word for each letter of the alphabet.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import takewhile

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platter.session import stored

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LETTERS = 6
MIN_COUNT = 5
FORM_RATIO = 5
_MOST_HELD = 300_000
#: Nodes up to this depth are numbered by their letters, 21 bits each, all others as they come.
_SPELT_DEPTH = 3


def count_words(texts: DataFrame, text_col: str = "text", letters: str = LETTERS, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``(word, n)``: every run of at least ``min_letters`` letters, A-Z in lower case, with its occurrences.

    Tasks count before they send anything on. Null and empty texts have no words.
    """
    run = re.compile(f"[{letters}]{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(run.findall((text.as_py() or "").encode().lower().decode()))
                if len(found) > _MOST_HELD:
                    yield _as_batch(found)
                    found.clear()
        yield _as_batch(found)

    counted = texts.select(text_col).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _as_batch(found: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])


def _numbered_nodes(words: DataFrame, spelling: Column, name: str) -> DataFrame:
    """Add ``name``: the trie nodes on the way through ``spelling``, from the root to its last letter.

    Words are dealt by their first letters, so that every deeper node lies in one partition. There,
    in sorted order, a word shares its first nodes with the word before it and opens the rest.
    """
    dealt = words.withColumn("_s", spelling).repartition(F.substring("_s", 1, _SPELT_DEPTH)).sortWithinPartitions("_s")
    schema = dealt.drop("_s").withColumn(name, F.array(F.lit(0).cast("long"))).schema

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        following = -1 - (TaskContext.get().partitionId() << 40)
        before, path = "", [0]
        for batch in batches:
            paths = []
            for word in batch.column("_s").to_pylist():
                shared = sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(before, word)))
                path = path[: shared + 1]
                for depth in range(shared, len(word)):
                    if depth < _SPELT_DEPTH:
                        path.append((path[-1] << 21) + ord(word[depth]))
                    else:
                        path.append(following)
                        following -= 1
                before = word
                paths.append(path)
            yield batch.drop_columns(["_s"]).append_column(name, pa.array(paths, pa.list_(pa.int64())))

    return dealt.mapInArrow(number, schema)


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, best)`` for each word of ``(word, n)`` that has a near word.

    Near words differ by one inserted, deleted or replaced letter. ``best`` is the near word of the
    largest ``n``, of several the first in code-point order, as ``(rank, word)`` with ``rank = -n``.
    Words must be distinct.
    """
    known = words.select("word", F.struct((-F.col("n")).alias("rank"), "word").alias("item"))
    nodes = _numbered_nodes(_numbered_nodes(known, F.col("word"), "head"), F.reverse("word"), "tail")
    size = F.length("word")
    letter = lambda i: F.substring("word", i + 1, F.lit(1))

    def split(i: Column, skipped: int) -> Column:
        # Skipping any of several like letters in a row gives the same word; only the last one counts there.
        counts = letter(i) != letter(i + 1) if skipped else F.lit(True)
        return F.struct(
            F.get("head", i).alias("before"), F.get("tail", size - i - skipped).alias("after"),
            F.lit(bool(skipped)).alias("skips"), counts.alias("counts"),
        )

    places = F.concat(
        F.transform(F.sequence(F.lit(0), size), lambda i: split(i, 0)),
        F.transform(F.sequence(F.lit(0), size - 1), lambda i: split(i, 1)),
    )
    pairs = nodes.select("item", F.inline(places))
    skips, counts = F.col("skips"), F.col("counts")
    groups = pairs.groupBy("before", "after").agg(
        F.sort_array(F.collect_list(F.when(skips, F.struct("item", "counts")))).alias("skipping"),
        F.min(F.when(~skips, F.col("item"))).alias("whole"),
        F.count_if(skips & counts).alias("shorter_by_one"),
        F.min(F.when(skips & counts, F.col("item"))).alias("longer"),
    ).where((F.size("skipping") > 1) | (F.col("whole").isNotNull() & (F.col("shorter_by_one") > 0)))

    def near_skipping(m: Column, i: Column) -> Column:
        other = F.get("skipping", F.when(i == 0, 1).otherwise(0))["item"]
        whole = F.when(m["counts"], F.col("whole"))
        n = F.size("skipping") - 1 + whole.isNotNull().cast("int")
        return F.struct(m["item"]["word"].alias("word"), n.cast("long").alias("n"), F.array_min(F.array(other, whole)).alias("best"))

    of_whole = F.struct(F.col("whole.word").alias("word"), F.col("shorter_by_one").alias("n"), F.col("longer").alias("best"))
    members = F.concat(F.transform("skipping", near_skipping), F.array(of_whole))
    found = groups.select(F.inline(members)).where("word is not null and n > 0")
    return found.groupBy("word").agg(F.sum("n").alias("n_near"), F.min("best").alias("best"))


def _with_roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` from ``(word, form)``: follow forms to the end, doubling the steps each time."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("_after"))
        longer = roots.join(after, "root", "left").select("word", F.coalesce("_after", "root").alias("root"), F.col("_after").isNotNull().alias("_moved"))
        longer = stored(longer, "roots")
        roots = longer.drop("_moved")
        if longer.where("_moved").isEmpty():
            return roots


def spelling_forms(
    texts: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = FORM_RATIO
) -> DataFrame:
    """Every word with at least ``min_count`` occurrences, and the word it is a variant of.

    ``form`` is the most frequent near word if it occurs at least ``ratio`` times as often, else null;
    ``root`` follows forms to the last one and is the word itself where there is none. ``n``,
    ``n_near`` and ``form_n`` count the word's occurrences, its near words and the form's occurrences.
    """
    words = stored(count_words(texts, text_col, min_letters=min_letters).where(F.col("n") >= min_count), "words")
    form = F.when(-F.col("best.rank") >= ratio * F.col("n"), F.col("best"))
    known = words.join(near_words(words), "word", "left").withColumn("_form", form)
    known = stored(known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("_form.word").alias("form"), (-F.col("_form.rank")).alias("form_n")), "forms")
    roots = _with_roots(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
