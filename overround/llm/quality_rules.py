"""Quality rules: text statistics, and boilerplate lines counted across documents.

Two things reject a document: a text that is too short or repeats itself, and
a text that is depleted, which is to say that little is left of it once the
lines that its host prints on many documents (menus, footers, notices) are
taken out.  Documents that stay can have these lines cut from their text.  Only
built-in column functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from overround.llm.text import BLANKS, let, without, words
from overround.session import checkpoint_root

SYMBOLS = "#*$%&|<>"
HAS_WORD = r"[^\x20\x09-\x0D]"
# Ids may repeat, so a document is known by its text and host as well.
ROW_KEY = ("doc_id", "host", "text_hash")


def repeated_window_words(tokens: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that the text holds twice or more.

    The hashed windows are sorted with their positions, so that equal ones
    are neighbours; the lengths their positions cover are then added up.  All
    of it happens inside the row.
    """

    def covered(ranked: Column) -> Column:
        again = F.filter(
            ranked,
            lambda x, i: (F.get(ranked, i - 1)["h"] == x["h"]) | (F.get(ranked, i + 1)["h"] == x["h"]),
        )
        starts = F.sort_array(F.transform(again, lambda x: x["at"]))
        return let(
            starts,
            lambda s: F.aggregate(
                F.transform(s, lambda p, i: F.least(F.lit(width), p - F.coalesce(F.get(s, i - 1), F.lit(-width)))),
                F.lit(0).cast("long"),
                lambda total, x: total + x,
            ),
        )

    def of(tokens: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(tokens) - width),
            lambda i: F.struct(F.xxhash64(*(F.get(tokens, i + k) for k in range(width))).alias("h"), i.alias("at")),
        )
        return F.when(F.size(tokens) > width, let(F.sort_array(windows), covered)).otherwise(F.lit(0).cast("long"))

    return let(tokens, of)


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text by name; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(HAS_WORD))
    sizes = let(words(text), lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_window_words(w).alias("r")))
    return {
        "sizes": sizes,
        "word_chars": F.length(without(text, BLANKS)).cast("long"),
        "n_symbols": (F.length(text) - F.length(without(text, SYMBOLS))).cast("long"),
        "n_dup_lines": let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")),
    }


def line_key(line: Column) -> Column:
    """The hash of a line without case, outer blanks and numbers, so that page numbers and dates do not tell lines apart.

    Digits inside words count, and so do those of lines without any letter, such as table rows.
    """
    plain = F.regexp_replace(F.lower(F.trim(line)), r"[\x20\x09-\x0D]+|(?<![\p{L}\p{Nd}])\p{Nd}++(?!\p{L})", " ")
    return F.xxhash64(F.when(line.rlike(r"\p{L}"), plain).otherwise(line))


def measured(documents: DataFrame, host: str, min_words: int, max_repeated_pct: int) -> DataFrame:
    """One row per document: its statistics, the base rules' verdict, and the key and word count of each line.

    Texts are read here once; all that follows works on these rows.
    """
    checkpoint_root(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    lines = F.transform(
        F.filter(F.split(text, "\n"), lambda x: x.rlike(HAS_WORD)),
        lambda x: F.struct(line_key(x).alias("key"), F.size(words(x)).alias("w")),
    )
    stats = documents.select(
        "doc_id", F.col(host).alias("host"), F.xxhash64(text).alias("text_hash"),
        *(c.alias(k) for k, c in text_statistics(text).items()), lines.alias("lines"),
    ).select("*", F.col("sizes.n").alias("n_words"), F.col("sizes.r").alias("n_repeat_words"))
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_pct * F.col("n_words"))
    return stats.drop("sizes").withColumn("base_failed", base_failed).checkpoint()


def common_lines(documents: DataFrame, max_documents: int) -> DataFrame:
    """Every occurrence of a line that more than ``max_documents`` different texts of its host hold.

    ``first_text`` is the text, by ``doc_id``, that keeps the line: the first that passes the base rules.
    """
    used = documents.select("doc_id", "host", "text_hash", "base_failed", F.posexplode("lines").alias("place", "line")).select(
        "*", "line.key", "line.w"
    )
    # Counting distinct (line, text) pairs first keeps a line of a hot host
    # from gathering in one task: what follows adds up partial counts.
    holder = F.when(~F.col("base_failed"), F.struct("doc_id", "text_hash"))
    common = (
        used.groupBy("host", "key", "text_hash")
        .agg(F.min(holder).alias("first"))
        .groupBy(F.col("host").alias("common_host"), F.col("key").alias("common_key"))
        .agg(F.count("*").alias("n_texts"), F.min("first")["text_hash"].alias("first_text"))
        .where(F.col("n_texts") > max_documents)
    )
    return used.join(common, F.col("host").eqNullSafe(F.col("common_host")) & (F.col("key") == F.col("common_key"))).select(
        "doc_id", "host", "text_hash", "key", "place", "w", "first_text"
    )


def judged(documents: DataFrame, common: DataFrame, min_left_pct: int) -> DataFrame:
    """Measured documents with what boilerplate takes from them, and ``kept``."""
    removed = (
        common.where("NOT text_hash <=> first_text")
        # A row that stands twice has each line once.
        .groupBy("doc_id", "host", "text_hash", "place").agg(F.first("w").alias("w"))
        .groupBy(*(F.col(c).alias(f"removed_{c}") for c in ROW_KEY))
        .agg(F.sum("w").alias("n_removed_words"), F.count("*").alias("n_removed_lines"))
    )
    rows = documents.drop("lines").join(removed, same_row("removed_"), "left").fillna(0, ["n_removed_words", "n_removed_lines"])
    left = F.col("n_words") - F.col("n_removed_words")
    return rows.withColumn("kept", ~F.col("base_failed") & (100 * left >= min_left_pct * F.col("n_words")))


def same_row(prefix: str) -> Column:
    return (
        (F.col("doc_id") == F.col(f"{prefix}doc_id"))
        & (F.col("text_hash") == F.col(f"{prefix}text_hash"))
        & F.col("host").eqNullSafe(F.col(f"{prefix}host"))
    )


def quality_rules(
    documents: DataFrame,
    host: str = "source",
    min_words: int = 50,
    max_repeated_pct: int = 50,
    max_documents: int = 50,
    min_left_pct: int = 20,
) -> DataFrame:
    """Judge every document; one row each with its statistics and ``kept``.

    ``base_failed``: under ``min_words`` words, or more than
    ``max_repeated_pct`` percent of them in repeated three-word windows.

    A line, however long, is boilerplate where more than ``max_documents`` different
    texts of one host hold it.  The host's first text that holds the line (by
    ``doc_id``, of those that pass the base rules) keeps it, and so do exact copies
    of that text, so nothing vanishes from the corpus.  A document is depleted if less
    than ``min_left_pct`` percent of its words are left without such lines.

    Null or empty text: no words, so the base rules reject it.  Null hosts
    form one host.  Rows that repeat a ``doc_id`` get a row each, judged by its own
    text.  An empty table gives no rows.  Other columns of the input are ignored.
    """
    rows = measured(documents, host, min_words, max_repeated_pct)
    return judged(rows, common_lines(rows, max_documents), min_left_pct).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_removed_lines", "n_removed_words",
    )


def keep_good_lines(
    documents: DataFrame,
    host: str = "source",
    min_words: int = 50,
    max_repeated_pct: int = 50,
    max_documents: int = 50,
    min_left_pct: int = 20,
) -> DataFrame:
    """The rows that the quality rules keep, all columns, with boilerplate lines cut from ``text``.

    Boilerplate is counted over all documents, as ``quality_rules`` does.  Of
    the texts that stay, the one with the smallest ``doc_id`` keeps the line,
    and so do its exact copies, which duplicate removal must still find equal.
    Nulls, repeated rows and empty tables are taken as in ``quality_rules``.
    """
    rows = measured(documents, host, min_words, max_repeated_pct)
    common = common_lines(rows, max_documents).checkpoint()
    rejected = judged(rows, common, min_left_pct).where(~F.col("kept")).select(*(F.col(c).alias(f"rejected_{c}") for c in ROW_KEY)).distinct().checkpoint()
    held = common.join(rejected, same_row("rejected_"), "left_anti").select(*ROW_KEY, "key").distinct()
    first = held.groupBy(F.col("host").alias("first_host"), F.col("key").alias("first_key")).agg(
        F.min(F.struct("doc_id", "text_hash"))["text_hash"].alias("first_text")
    )
    cut = (
        held.join(first, F.col("host").eqNullSafe(F.col("first_host")) & (F.col("key") == F.col("first_key")))
        .where("text_hash <> first_text")
        .groupBy(*(F.col(c).alias(f"cut_{c}") for c in ROW_KEY))
        .agg(F.collect_set("key").alias("cut_lines"))
    )
    text = F.col("row.text")
    left = F.filter(F.split(text, "\n"), lambda line: ~(line.rlike(HAS_WORD) & F.array_contains("cut_lines", line_key(line))))
    cleaned = F.when(F.col("cut_lines").isNull(), text).otherwise(F.array_join(left, "\n")).alias("text")
    return (
        documents.select(
            F.struct("*").alias("row"), "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), F.col(host).alias("host")
        )
        .join(rejected, same_row("rejected_"), "left_anti")
        .join(cut, same_row("cut_"), "left")
        .select(*(cleaned if name == "text" else F.col(f"row.`{name}`") for name in documents.columns))
    )
