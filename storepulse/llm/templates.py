"""Finds benchmark questions in texts, also when their numbers or names were changed.

Texts become templates: numbers, names and units turn into typed
placeholders, case and punctuation go. Any capitalised word is taken for a
name, at the start of a sentence too. Since case may have changed, words are
also compared with names left as they are. Runs of ``WINDOW`` template words
are hash-joined with those of the benchmark. Matches on one diagonal (the same
distance between place in the text and place in the item) belong to one copy.
Every value of the item must always stand for the same value in the copy;
runs over values that don't are no evidence. An item is found in a text when
the other runs are at least ``MIN_SHARE`` of its runs, or when they cover
``EXCERPT`` words in a row of which at most ``WINDOW`` have other values.
An item of fewer than ``WINDOW`` words is found where all its words stand in a
row with its own values, even if it is a single word. Clean texts hold such
phrases too, so matches of items under ``TELLING_WORDS`` words are marked as
``weak``, and ``without_benchmark`` removes no text for them unless told to.

Everything is DataFrame expressions. The benchmark's runs are broadcast if
they are at most ``BROADCAST_RUNS``; else Spark shuffles both sides. Null and
empty texts or items match nothing. Rows are told apart by id and text, so
either may be null or repeated. Other columns are ignored. A copy whose names
were changed and whose capitals were dropped as well is found only by its
runs without names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, functions as F

from storepulse.session import materialize

WINDOW = 8
MIN_SHARE = 0.4
EXCERPT = 13
TELLING_WORDS = 5
BROADCAST_RUNS = 1_000_000
UNITS = ("mm", "cm", "m", "km", "inch", "inches", "feet", "miles", "g", "kg", "pounds", "ml", "l", "liters", "litres",
         "seconds", "minutes", "hours", "days", "weeks", "months", "years", "percent", "dollars", "euros", "cents")
_NAME = "\u0001"
#: Everything in ASCII but letters, digits and the mark, and punctuation beyond ASCII.
_BETWEEN = "[\u0000\u0002-/:-`{-\u00bf\u2000-\u206f\u3000-\u303f]+"


def _template_words(table: DataFrame, text_col: str) -> DataFrame:
    """``table`` with the text's words in small letters; names start with a mark."""
    marked = F.regexp_replace(F.col(text_col).cast("string"), r"\p{Lu}(?=\p{Ll})(?<![\p{L}\p{N}].)", _NAME + "$0")
    words = F.array_remove(F.split(F.lower(marked), _BETWEEN), "")
    return table.withColumn("words", words).drop(text_col)


def _unmarked(word: Column) -> Column:
    return F.when(word.startswith(_NAME), F.substring(word, 2, 1 << 30)).otherwise(word)


def _placeholder(word: Column) -> Column:
    """1 for a number, 3 for a unit, else null. The word has no mark."""
    return F.when(word < ":", 1).when(word.isin(*UNITS), 3).cast("long")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _runs(hashes: Column) -> Column:
    """Hashes of all runs of ``WINDOW`` words from the words' hashes."""
    def doubled(span: int):
        """From hashes of ``span`` words to hashes of twice as many."""
        return lambda x: F.zip_with(F.slice(x, 1, F.greatest(F.size(x) - span, F.lit(0))),
                                    F.slice(x, span + 1, F.greatest(F.size(x) - span, F.lit(0))), lambda a, b: F.xxhash64(a, b))

    for span in (1, 2, 4):
        hashes = _once(hashes, doubled(span))
    return hashes


def _short_runs(words: Column, length: int) -> Column:
    """Hashes of all runs of ``length`` words with their own values."""
    return F.when(F.size(words) >= length, F.transform(F.sequence(F.lit(1), F.size(words) - (length - 1)),
                                                       lambda i: F.xxhash64(F.slice(words, i, length))))


def _template_runs(table: DataFrame, lengths: Iterable[int] = ()) -> DataFrame:
    """``table``, a row for each run of its ``words`` with its hash ``run``, its place ``at`` and whether
    names are placeholders in it (``named``); also for runs of the shorter ``lengths``."""
    def series(words: Column, plain: Column) -> Column:
        hashes = F.transform(plain, lambda w: F.coalesce(_placeholder(w), F.xxhash64(w)))
        both = _once(hashes, lambda h: F.array(
            F.struct(F.lit(False).alias("named"), _runs(h).alias("runs")),
            F.struct(F.lit(True).alias("named"), _runs(F.zip_with(words, h, lambda w, x: F.when(w.startswith(_NAME), 2).otherwise(x))).alias("runs"))))
        short = [F.struct(F.lit(False).alias("named"), _short_runs(plain, n).alias("runs")) for n in lengths]
        return F.concat(both, F.array(*short)) if short else both

    kept = [c for c in table.columns if c != "words"]
    each = table.select(*kept, F.inline(_once(F.col("words"), lambda w: _once(F.transform(w, _unmarked), lambda p: series(w, p)))))
    return (each.select(*kept, "named", F.posexplode("runs").alias("at", "run"))
            .withColumn("run", F.when(F.col("named"), F.bitwise_not("run")).otherwise(F.col("run"))))


def _values(found: DataFrame, docs: DataFrame, items: DataFrame) -> DataFrame:
    """Of each diagonal, the places in the item whose value is replaced inconsistently (``broken``; names
    apart, ``broken_names``) and those whose value is replaced at all (``changed``)."""
    places = found.select("key", "item", "shift", F.explode(F.sequence("item_at", F.col("item_at") + (WINDOW - 1))).alias("item_at")).distinct()
    asked = (_template_words(items, "text").select("item", F.posexplode("words").alias("item_at", "word"))
             .select("item", "item_at", _unmarked(F.col("word")).alias("asked"), F.col("word").startswith(_NAME).alias("marked"))
             .withColumn("name", _placeholder(F.col("asked")).isNull()).where("marked or not name").drop("marked"))
    wanted = places.join(asked, ["item", "item_at"]).withColumn("at", F.col("item_at") + F.col("shift"))
    told = _template_words(docs.join(wanted.groupBy("key").agg(F.collect_set("at").alias("places")), "key"), "text")
    told = told.select("key", F.inline(_once(F.col("words"), lambda w: F.transform("places", lambda at: F.struct(
        at.alias("at"), _unmarked(F.get(w, at)).alias("value"))))))
    each = (wanted.join(told, ["key", "at"]).groupBy("key", "item", "shift", "asked", "name")
            .agg(F.min("value").alias("least"), F.max("value").alias("most"), F.collect_set("item_at").alias("places")))

    def where(condition: str) -> Column:
        return F.flatten(F.collect_list(F.when(F.expr(condition), F.col("places"))))

    return each.groupBy("key", "item", "shift").agg(
        where("least <> most and not name").alias("broken"), where("least <> most and name").alias("broken_names"),
        where("least <> asked or most <> asked").alias("changed"))


def _over(places: str, at: Column, length: int) -> Column:
    """Those of ``places`` that lie in the ``length`` words from ``at`` on."""
    return F.filter(F.coalesce(places, F.array().cast("array<int>")), lambda x: (x >= at) & (x < at + length))


def _leaks(docs: DataFrame, items: DataFrame, min_share: float) -> DataFrame:
    """``key`` and ``id`` of texts, ``item`` found in them, ``share``, ``verbatim`` and ``weak``."""
    words = _template_words(items, "text").withColumn("n_words", F.size("words"))
    lengths = sorted(r[0] for r in words.where(F.col("n_words").between(1, WINDOW - 1)).select("n_words").distinct().collect())
    asked = (_template_runs(words).where(f"n_words >= {WINDOW}")
             .unionByName(words.where(f"n_words between 1 and {WINDOW - 1}").select(
                 "item", "n_words", F.lit(False).alias("named"), F.lit(0).alias("at"),
                 F.xxhash64(F.transform("words", _unmarked)).alias("run"))))
    asked = materialize(asked.withColumnRenamed("at", "item_at"), "benchmark-runs")
    small = asked.limit(BROADCAST_RUNS + 1).count() <= BROADCAST_RUNS
    texts = _template_runs(_template_words(docs, "text"), lengths).drop("named")
    found = texts.join(F.broadcast(asked) if small else asked, "run")
    found = materialize(found.select("key", "id", "item", "n_words", "named", "item_at", (F.col("at") - F.col("item_at")).alias("shift")),
                        "benchmark-matches")
    at = F.col("item_at")
    copies = (found.join(_values(found, docs, items), ["key", "item", "shift"], "left")
              .where((F.size(_over("broken", at, WINDOW)) == 0) & (~F.col("named") | (F.size(_over("broken_names", at, WINDOW)) == 0)))
              .groupBy("key", "id", "item", "n_words", "shift")
              .agg(F.collect_set("item_at").alias("held"), F.first("changed").alias("changed"),
                   F.bool_and(F.size(_over("changed", at, WINDOW)) == 0).alias("verbatim")))
    # Two runs that overlap or touch cover all words between their ends.
    excerpt = F.exists("held", lambda a: F.exists("held", lambda b: (b >= a + (EXCERPT - WINDOW)) & (b <= a + WINDOW))
                       & (F.size(_over("changed", a, EXCERPT)) <= WINDOW))
    return (copies.withColumn("excerpt", excerpt).groupBy("key", "id", "item", "n_words")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_list("held")))).alias("held"),
                 F.bool_or("excerpt").alias("excerpt"), F.bool_and("verbatim").alias("verbatim"))
            .withColumn("share", F.col("held") / F.greatest(F.col("n_words") - (WINDOW - 1), F.lit(1)))
            .where((F.col("share") >= min_share) | F.col("excerpt"))
            .select("key", "id", "item", "share", "verbatim", (F.col("n_words") < TELLING_WORDS).alias("weak")))


def _keyed(table: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return table.select(_key(table, id_col, text_col).alias("key"), F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))


def _key(table: DataFrame, id_col: str, text_col: str) -> Column:
    """Never null, and another one for each id and text."""
    return F.xxhash64(table[id_col].isNull(), table[id_col], table[text_col].cast("string"))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", min_share: float = MIN_SHARE) -> DataFrame:
    """One row per text and benchmark item found in it: ``id_col``, ``item_col``, the
    ``share`` of the item's runs, whether all placeholders hold the item's own values (``verbatim``), and
    whether the item is too short to tell a leak from chance (``weak``)."""
    items = _keyed(benchmark, item_col, item_text_col).distinct().withColumnRenamed("key", "item")
    found = _leaks(_keyed(docs, id_col, text_col), items.select("item", "text"), min_share)
    return (found.join(items.select("item", F.col("id").alias("item_id")), "item")
            .select(F.col("id").alias(id_col), F.col("item_id").alias(item_col), "share", "verbatim", "weak"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", weak_too: bool = False) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found, unchanged.

    Weak matches count only with ``weak_too``; ``benchmark_matches`` lists them.
    """
    items = _keyed(benchmark, item_col, "text").distinct().select(F.col("key").alias("item"), "text")
    leaks = _leaks(_keyed(docs, id_col, text_col), items, MIN_SHARE).where(F.lit(weak_too) | ~F.col("weak"))
    leaks = leaks.select(F.col("key").alias("leaked")).distinct()
    return docs.join(leaks, _key(docs, id_col, text_col) == leaks["leaked"], "left_anti")
