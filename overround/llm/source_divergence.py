"""How the wording of sources differs: distances between them, and the terms that mark each one.

Terms are the longest runs of ASCII letters and non-ASCII characters, with A-Z in
lower case.  Each language keeps the terms that enough of its documents use.  A
group (a language's source) and the whole language then give each kept term a
share, in billionths and smoothed; two shares p and q differ by
``(p - q)**2 // (p + q)``.  All arithmetic is in integers.

The strongest terms of a group come from its skyband.  A term that is rarer in the
group, commoner in the language and later in the alphabet than k others can't be
among the k strongest, so partitions drop such terms before any are exchanged.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from overround.session import checkpoint_root, ship_library

# In UTF-8, terms can be told byte by byte: all bytes that belong to none become spaces.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()
# Counts are handed to Spark when a task holds about this many.
COUNTS_AT_ONCE = 400_000
# Distances between groups are summed over blocks of about this many shares.
SHARES_AT_ONCE = 1 << 18
GROUP = ["lang", "source"]


def count_terms(documents: DataFrame) -> DataFrame:
    """Per lang, source and term: occurrences ``n`` and documents ``docs``.

    Each group also has a row for the empty term, with zeros, so that groups
    without terms are known.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, used = defaultdict(Counter), defaultdict(Counter)

        def portion() -> pd.DataFrame:
            rows = [(*group, term.decode(), n, used[group][term]) for group, terms in seen.items() for term, n in terms.items()]
            rows += [(*group, "", 0, 0) for group in seen]
            seen.clear()
            used.clear()
            return pd.DataFrame(rows, columns=["lang", "source", "term", "n", "docs"])

        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                terms = text.encode().translate(LETTERS).split()
                seen[lang, source].update(terms)
                used[lang, source].update(set(terms))
            if sum(map(len, seen.values())) >= COUNTS_AT_ONCE:
                yield portion()
        yield portion()

    texts = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in (*GROUP, "text")])
    counted = texts.mapInPandas(run, "lang string, source string, term string, n long, docs long")
    return counted.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: str, total: str) -> Column:
    """A term's smoothed share in billionths, in decimals so that large counts stay exact."""
    return F.expr(f"1 + (1000000000 * (CAST({count} AS DECIMAL(25, 0)) + 2)) div ({total} + 2 * terms)")


def difference(p, q):
    return (p - q) ** 2 // (p + q)


def skyband(counts: DataFrame, k: int) -> DataFrame:
    """The terms of each partition that fewer than ``k`` others of their group dominate.

    One term dominates another if it has as many or more occurrences in the group
    (``n``), as many or fewer in the language (``lang_n``), and comes first in
    code-point order.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, band = None, None
        for batch in batches:
            for found, rows in batch.groupby(GROUP, sort=False):
                if found != group and band is not None:
                    yield band
                band = extend(band if found == group else rows[:0], rows, k)
                group = found
        if band is not None:
            yield band

    # Whatever dominates a term comes before it in this order.
    ordered = counts.sortWithinPartitions(*GROUP, F.desc("n"), "lang_n", "term")
    return ordered.mapInPandas(run, counts.schema)


def extend(band: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Add to a group's band the later rows that fewer than ``k`` terms of it dominate.

    Terms are compared by their first letters only, so a few more may stay.
    """
    both = pd.concat([band, rows])
    common = both["lang_n"].to_numpy()
    place = np.unique(both["term"].to_numpy().astype("U8"), return_inverse=True)[1]
    kept, size = np.arange(len(both)), len(band)
    kept_common, kept_place = common.copy(), place.copy()
    for start in range(len(band), len(both), 1024):
        some = slice(start, start + 1024)
        known = size
        above = ((kept_common[:known] <= common[some, None]) & (kept_place[:known] < place[some, None])).sum(axis=1)
        for i in np.flatnonzero(above < k):
            at = start + i
            new = slice(known, size)
            if above[i] + np.count_nonzero((kept_common[new] <= common[at]) & (kept_place[new] < place[at])) < k:
                kept[size], kept_common[size], kept_place[size] = at, common[at], place[at]
                size += 1
    return both.iloc[kept[:size]]


def distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Per pair of sources of a language, the difference of their shares summed over all kept terms.

    ``shares`` lists the terms that a group uses, and ``groups`` its share of any
    other term.  Terms are dealt into blocks, and a block meets all groups of its
    language, which are no more than the square root of the result's rows.
    """
    last = f"terms * sources div {SHARES_AT_ONCE}"
    dealt = shares.withColumn("block", F.expr(f"pmod(xxhash64(term), 1 + {last})"))
    # New names for the columns, as both sides come from the same tables.
    wanted = groups.select(*[F.col(c).alias(c) for c in (*GROUP, "unused_share")], F.expr(f"explode(sequence(0L, {last})) AS block"))

    def run(used: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("source")
        sources = known["source"].to_numpy()
        names, term = np.unique(used["term"].to_numpy(dtype=object), return_inverse=True)
        table = np.repeat(known["unused_share"].to_numpy()[:, None], len(names), axis=1)
        table[pd.Index(sources).get_indexer(used["source"]), term] = used["share"]
        found = []
        for i, row in enumerate(table[:-1]):
            sums = difference(row, table[i + 1 :]).sum(axis=1)
            found.append(pd.DataFrame({"source": sources[i], "item": sources[i + 1 :], "value": sums}))
            found.append(found[-1].rename(columns={"source": "item", "item": "source"}))
        lang = known["lang"].iloc[0]
        return pd.concat([pd.DataFrame(columns=["source", "item", "value"]), *found]).assign(lang=lang)[["lang", "source", "item", "value"]]

    key = ["lang", "block"]
    summed = dealt.select(*GROUP, "block", "term", "share").groupBy(*key).cogroup(wanted.groupBy(*key)).applyInPandas(
        run, "lang string, source string, item string, value long"
    )
    return summed.groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))


def source_divergence(documents: DataFrame, min_documents: int = 10, top: int = 10) -> DataFrame:
    """Compare the sources of each language by the terms they use.

    Columns lang, source, part, item, value and rank (from 1, by falling value,
    then item).  Part ``pair`` has every other source of the language with the
    summed difference of all shares.  Part ``term`` has the ``top`` terms whose
    share in the group exceeds that in the language, with the difference.

    Null texts, languages and sources count as empty strings.  Repeated rows
    count each time.  A group without terms still gets its pairs; a language
    without kept terms has distances of 0.  An empty table gives no rows.  Other
    columns of the input are ignored.
    """
    spark = documents.sparkSession
    ship_library(spark)
    checkpoint_root(spark)
    whole = Window.partitionBy("lang", "term")
    counted = count_terms(documents).select(
        *GROUP, "term", "n", F.sum("n").over(whole).alias("lang_n"), F.sum("docs").over(whole).alias("lang_docs")
    )
    counts = counted.where((F.col("lang_docs") >= min_documents) | (F.col("term") == "")).drop("lang_docs").checkpoint()
    named = F.when(F.col("term") != "", F.col("term"))
    langs = counts.groupBy("lang", "term").agg(F.first("lang_n").alias("lang_n"), F.count("*").alias("sources")).groupBy("lang").agg(
        F.sum("lang_n").alias("lang_total"), F.count(named).alias("terms"), F.max(F.when(named.isNull(), F.col("sources"))).alias("sources")
    )
    # One row per group.
    groups = counts.groupBy(*GROUP).agg(F.sum("n").alias("total")).join(langs, "lang")
    groups = groups.withColumn("unused_share", F.when(F.col("terms") > 0, share("0", "total")).otherwise(1)).checkpoint()
    shares = counts.where("n > 0").join(groups, GROUP).withColumn("share", share("n", "total"))
    pairs = distances(shares, groups)
    # Whatever dominates a term that is commoner in its group than in the language is so too.
    marking = shares.withColumn("lang_share", share("lang_n", "lang_total")).where("share > lang_share").select(
        *GROUP, "term", "n", "lang_n", F.expr("(share - lang_share) * (share - lang_share) div (share + lang_share)").alias("value")
    )
    terms = skyband(skyband(marking, top).repartition(*GROUP), top).select(*GROUP, F.col("term").alias("item"), "value")
    order = Window.partitionBy(*GROUP, "part").orderBy(F.desc("value"), "item")
    both = pairs.withColumn("part", F.lit("pair")).unionByName(terms.withColumn("part", F.lit("term")))
    ranked = both.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top)).select(*GROUP, "part", "item", "value", "rank")
