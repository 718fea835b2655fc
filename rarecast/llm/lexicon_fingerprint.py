"""Document fingerprints from words of middling rarity (I-Match).

Very common words say little about a document and very rare ones are often
typing errors, so only terms within a band of inverse document frequency count.
A fingerprint holds a hash of all of a document's distinct terms in the band,
in order, and one for each of several random subsets of the lexicon. Changing a
few words changes the first hash but spares most subsets that lack those words,
and the share of subsets that two documents agree on tells how alike they are.

Dense subsets tell short documents apart, sparse ones still agree between long
documents that differ in many words, so there are subsets of several densities.

Document frequencies are counted in a fixed number of hash slots. The lexicon so
has the same size for any corpus and can go along with each task. Terms in one
slot share the slot's count, which moves the band's edges by the slot's share
of rare words at most.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecast.llm.columns import let

SLOTS = 1 << 20
#: Of the lexicon, each group of subsets divides up one part in so many.
THINNING = (1, 16, 128)
SUBSETS = 16
#: Where the subsets' ranges of 64-bit hashes begin, and where the last one ends.
BOUNDS = (*range(-(1 << 63), 1 << 63, (1 << 64) // SUBSETS), (1 << 63) - 1)


@dataclass(frozen=True)
class Lexicon:
    """Which hash slots hold terms in the band, as 64-bit masks."""

    masks: tuple[int, ...]

    def holds(self, term: Column) -> Column:
        mask = F.get(F.split(F.lit(",".join(map(str, self.masks))), ",").cast("array<bigint>"), F.shiftright(_slot(term), 6))
        return F.getbit(mask, F.pmod(_slot(term), F.lit(64)).cast("int")) == 1


def _slot(term: Column) -> Column:
    return term.bitwiseAND(SLOTS - 1).cast("int")


def terms(text: Column) -> Column:
    """Hashes of the text's distinct words of letters and digits in lower case; a null text has none."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(F.array_distinct(words), lambda word: F.xxhash64(word))


def fit_lexicon(docs: DataFrame, text: str = "text", least_idf: float = 3.0, most_idf: float = 10.0) -> Lexicon:
    """The lexicon of terms whose inverse document frequency, log(documents / holding it), lies in the band.

    The defaults keep terms in at most 1 of 20 and at least 1 of 22,026 documents.
    """
    slots = docs.select(F.explode(F.array_distinct(F.transform(terms(F.col(text)), _slot))).alias("slot"))
    idf = F.log(F.lit(float(max(1, docs.count()))) / F.count("*"))
    kept = slots.groupBy("slot").agg(idf.alias("idf")).where(F.col("idf").between(least_idf, most_idf))
    words = kept.groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, slot % 64)")).alias("mask"))
    masks = dict(words.collect())
    return Lexicon(tuple(masks.get(word, 0) for word in range(SLOTS // 64)))


def _signature(kept: Column) -> Column:
    """Four hexadecimal digits for a subset's terms; nothing for none."""
    return F.when(F.size(kept) > 0, F.lower(F.lpad(F.hex(F.xxhash64(kept).bitwiseAND(0xFFFF)), 4, "0"))).otherwise("")


def _signatures(found: Column, part: int) -> Column:
    """One signature for each subset of the lexicon's terms with hashes divisible by ``part``.

    A subset is a range of hashes. The ranges' bounds are sorted in among the
    terms, so that each subset is a slice between two bounds.
    """
    bounds = F.array(*(F.lit(bound) for bound in BOUNDS))
    thin = found if part == 1 else F.filter(found, lambda h: F.pmod(h, F.lit(part)) == 0)

    def sliced(marked: Column) -> Column:
        places = F.transform(bounds, lambda bound: F.array_position(marked, bound).cast("int"))

        def subset(places: Column) -> Callable[[Column], Column]:
            start = lambda i: F.get(places, i) + 1
            return lambda i: let(F.slice(marked, start(i), F.get(places, i + 1) - start(i)), _signature)

        return let(places, lambda places: F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), subset(places)))

    return let(F.sort_array(F.concat(thin, bounds)), sliced)


def fingerprint(text: Column, lexicon: Lexicon) -> Column:
    """The text's fingerprint: signatures joined by dots, the one of all terms first.

    Equal texts have equal fingerprints. A text without terms in the band is
    known by all its terms, and one without any terms by its characters, a null
    text counting as empty.
    """

    def signed(found: Column) -> Column:
        known_by = F.when(F.size(found) > 0, F.xxhash64(found)).otherwise(F.xxhash64(F.coalesce(text, F.lit(""))))
        whole = F.lower(F.lpad(F.hex(known_by), 16, "0"))
        return F.array_join(F.concat(F.array(whole), *(_signatures(found, part) for part in THINNING)), ".")

    banded = lambda all_terms: let(F.filter(all_terms, lexicon.holds), lambda kept: F.when(F.size(kept) > 0, kept).otherwise(all_terms))
    return let(F.sort_array(let(terms(text), banded)), signed)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; 1 means equal, null if either is null.

    Within a group of subsets it is the share that both agree on, of those where
    either has a term (of at least four, so that one common term of two short
    texts doesn't count as much). The group that agrees most decides.
    """

    def compared(pairs: Column) -> Column:
        def share(group: int) -> Column:
            part = F.slice(pairs, 2 + group * SUBSETS, SUBSETS)
            held = F.filter(part, lambda p: (p["a"] != "") | (p["b"] != ""))
            return F.size(F.filter(held, lambda p: p["a"] == p["b"])) / F.greatest(F.size(held), F.lit(4))

        return F.greatest(*(share(group) for group in range(len(THINNING))))

    pairs = F.zip_with(F.split(a, r"\."), F.split(b, r"\."), lambda x, y: F.struct(x.alias("a"), y.alias("b")))
    return F.when(a == b, 1.0).otherwise(let(pairs, compared))
