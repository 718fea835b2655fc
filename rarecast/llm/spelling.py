"""Spelling variants: words that differ by one code point, found through numbered trie nodes.

All words are put into two tries, one forwards and one from the end, and the
nodes of both are numbered. A word then is a list of pairs, one for each place
between its code points: the node of all before it and the node of all after it.
Leaving out one code point gives a pair, too. Two words with the same pair of
numbers after leaving out a code point differ by a replaced one; a word whose
whole pair equals such a pair lacks that code point. Equal numbers mean equal
strings, so these neighbours are exact.

The words that share a pair differ in a single code point at a single place.
There are no more of them than there are letters, however large the vocabulary.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarecast.llm.scratch import checkpointed

#: Words that begin with the same so many code points are numbered by one task, in sorted order.
SHARED_START = 3

#: Letters of western European words; the signs for times and division lie between them.
LETTERS = "A-Za-zÀ-ÿ"


def letter_runs(text: Column, shortest: int = 1) -> Column:
    """All runs of letters with at least so many of them, with A-Z in lower case. A null text has none."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    return F.transform(runs, lambda run: F.translate(run, string.ascii_uppercase, string.ascii_lowercase))


def number_trie_nodes(words: Iterator[str], first_number: int) -> Iterator[list[int]]:
    """For each of the sorted words, the numbers of the trie nodes on its way, from the root to its end.

    Nodes above ``SHARED_START`` are numbered by their path, below zero, so
    that tasks that share them agree. The others get numbers in order of
    appearance. Only the way to the last word is kept in memory.
    """
    last, way, number = "", [-1], first_number
    for word in words:
        same = 0
        while same < min(len(last), len(word)) and last[same] == word[same]:
            same += 1
        del way[same + 1:]
        for depth in range(same + 1, len(word) + 1):
            if depth < SHARED_START:
                way.append((way[-1] + 1 << 21) - ord(word[depth - 1]) - 2)
            else:
                way.append(number)
                number += 1
        last = word
        yield list(way)


def _add_nodes(words: DataFrame, spelling: Column, name: str) -> DataFrame:
    """Add the numbers of the trie nodes on each word's way in the trie of these spellings."""
    schema = T.StructType([*words.schema, T.StructField(name, T.ArrayType(T.LongType()))])
    column = f"{name}_spelling"

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: list[pa.RecordBatch] = []

        def spellings() -> Iterator[str]:
            for batch in batches:
                current[:] = [batch]
                yield from batch.column(column).to_pylist()

        ways = []
        for way in number_trie_nodes(spellings(), TaskContext.get().partitionId() << 40):
            ways.append(way)
            if len(ways) == current[0].num_rows:
                yield current[0].drop_columns([column]).append_column(name, pa.array(ways, pa.list_(pa.int64())))
                ways = []

    words = words.withColumn(column, spelling)
    together = words.repartition(F.substring(column, 1, SHARED_START)).sortWithinPartitions(column)
    return together.mapInArrow(numbered, schema)


def _pairs(words: DataFrame) -> DataFrame:
    """Each word's pairs of nodes: whole, and with one code point left out.

    Of equal neighbouring code points, leaving out any gives the same string;
    only the first one counts as a shortening.
    """
    length = F.char_length("word")
    letter = lambda i: F.substring("word", i, F.lit(1))
    node = lambda column, i: F.get(column, i)
    pair = lambda i, after, kind: F.struct(node("forward", i).alias("before"), node("backward", after).alias("after"), kind.alias("kind"))
    whole = F.transform(F.sequence(F.lit(0), length), lambda i: pair(i, length - i, F.lit("whole")))
    first = lambda i: F.when((i > 0) & (letter(i) == letter(i + 1)), "again").otherwise("short")
    short = F.transform(F.sequence(F.lit(0), length - 1), lambda i: pair(i, length - i - 1, first(i)))
    return words.select("word", "n", F.explode(F.concat(whole, short)).alias("pair")).select("word", "n", "pair.*")


def near_words(words: DataFrame) -> DataFrame:
    """The number of near words of each word that has any, and the most frequent one.

    ``words`` holds distinct words of at least one code point and their counts
    n. Two words are near if one inserted, deleted or replaced code point
    makes them equal. Returns word, n_near and best, a struct of minus_n and
    word; of equally frequent near words, best is the first in code-point order.
    """
    words = _add_nodes(words.select("word", "n"), F.col("word"), "forward")
    pairs = _pairs(_add_nodes(words, F.reverse("word"), "backward"))
    member = F.struct((-F.col("n")).alias("minus_n"), "word")
    of_kind: Callable[..., Column] = lambda *kinds: F.array_sort(F.collect_list(F.when(F.col("kind").isin(*kinds), member)))
    groups = pairs.groupBy("before", "after").agg(of_kind("short").alias("short"), of_kind("again").alias("again"), of_kind("whole").alias("whole"))
    groups = groups.where("size(short) + size(again) > 1 or size(short) > 0 and size(whole) > 0")

    def near(members: str, *others: str) -> Column:
        """Each member with the number and the best of the other words that are near to it through this pair."""
        two_best = F.array_sort(F.concat(*(F.slice(other, 1, 2) for other in others)))
        count = sum((F.size(other) for other in others), F.lit(0)) - F.lit(int(members in others))
        best = lambda m: F.get(F.filter(two_best, lambda o: o["word"] != m["word"]), F.lit(0))
        return F.transform(members, lambda m: F.struct(m["word"].alias("word"), count.alias("n_near"), best(m).alias("best")))

    found = F.concat(near("short", "short", "again", "whole"), near("again", "short", "again"), near("whole", "short"))
    found = groups.select(F.explode(found).alias("found")).select("found.*").where("n_near > 0")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow word -> form to the end: word and root for each word that has a form.

    Every round joins the table with itself, which doubles the steps taken.
    Forms must not lead in a circle.
    """
    roots = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = checkpointed(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def group_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Each word's more usual spelling: the most frequent near word, if it is so many times as frequent as the word.

    ``words`` has word and n, its count. Rows of one word are added up; null
    and empty words are left out, and other columns are ignored. Returns word,
    form (null if there is none), root (the last form reached by going from
    form to form; the word itself if it has none), n, n_near (the number of
    near words) and form_n (the form's count).
    """
    words = words.where("word != ''").groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))
    words = checkpointed(words)
    found = words.join(near_words(words), "word", "left")
    usual = -F.col("best.minus_n") >= times * F.col("n")
    found = checkpointed(found.select(
        "word", F.when(usual, F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(usual, -F.col("best.minus_n")).alias("form_n"),
    ))
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
