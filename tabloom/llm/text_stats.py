"""Statistics of whole texts, computed by Spark expressions in the row that holds the text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = "\x20\t\n\x0b\x0c\r"
SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 3
LOOKUP_LIMIT = 64


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for blank texts."""
    return F.array_remove(F.split(text, SPACE), "")


def _starts_by_lookup(windows: Column, repeated: Column) -> Column:
    return F.array_compact(F.transform(
        windows, lambda h, i: F.when(F.array_contains(repeated, h), i)))


def _starts_by_sorting(windows: Column) -> Column:
    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def equal_neighbours(r: Column) -> Column:
        return F.filter(r, lambda x, i: (x["h"] == F.get(r, i - 1)["h"])
                        | (x["h"] == F.get(r, i + 1)["h"]))

    # The array around the pairs binds them once; else each lambda call would sort them anew.
    return F.sort_array(F.transform(F.flatten(F.transform(F.array(pairs), equal_neighbours)),
                                    lambda x: x["i"]))


def repeated_words(windows: Column, repeated: Column) -> Column:
    """How many words lie in windows whose hash is among ``repeated``.

    Few repeated hashes are looked up one by one; for many, sorted (hash,
    position) pairs bring equal windows together, so that very repetitive long
    texts don't take quadratic time.  Both find the same windows.  Each adds the
    words that the one before it, by position, hasn't covered.
    """
    starts = F.when(F.size(repeated) <= LOOKUP_LIMIT, _starts_by_lookup(windows, repeated)
                    ).otherwise(_starts_by_sorting(windows))
    return F.aggregate(
        starts, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total")),
        lambda a, i: F.struct(
            i.alias("last"),
            (a["total"] + F.least(F.lit(WINDOW), i - a["last"])).alias("total")),
        lambda a: a["total"].cast("bigint"))


def with_text_stats(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by counts taken over all of it (null counts as empty).

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_capitals`` and ``n_repeat_words`` (words in 3-word windows that occur
    at least twice, the first occurrence included).

    Everything happens inside the row, so no text is moved, and the work for a
    text of n words is n log n at most.
    """
    rest = [c for c in docs.columns if c != text]
    stats = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_capitals"]
    t = F.col("_text")
    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(*rest, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    split = split.withColumns({"_words": words_of(t), "_lines": lines})
    w = F.col("_words")
    counted = split.select(
        *rest, F.size(w).cast("bigint").alias("n_words"),
        F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
        F.regexp_count(t, F.lit(SYMBOL)).cast("bigint").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint")
        .alias("n_dup_lines"),
        F.regexp_count(t, F.lit(r"\p{Lu}")).cast("bigint").alias("n_capitals"),
        F.transform(w, lambda x: F.xxhash64(x)).alias("_hashes"))
    h = F.col("_hashes")
    pairs = F.zip_with(h, F.slice(h, F.lit(2), F.size(h)), lambda a, b: F.xxhash64(a, b))
    windows = F.slice(
        F.zip_with(pairs, F.slice(h, F.lit(3), F.size(h)), lambda a, b: F.xxhash64(a, b)),
        F.lit(1), F.greatest(F.size(h) - (WINDOW - 1), F.lit(0)))
    hashed = counted.select(*rest, *stats, windows.alias("_windows"))
    v = F.col("_windows")
    ranked = hashed.select("*", F.sort_array(v).alias("_sorted"))
    r = F.col("_sorted")
    found = ranked.select(*rest, *stats, v, F.array_distinct(
        F.filter(r, lambda x, i: x == F.get(r, i + 1))).alias("_repeated"))
    return found.select(
        *rest, *stats, F.when(F.size("_repeated") == 0, F.lit(0).cast("bigint"))
        .otherwise(repeated_words(v, F.col("_repeated"))).alias("n_repeat_words"))
