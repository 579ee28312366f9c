"""Finding the listing that a misspelt app name was meant for.

Comparing every reviewed name with every listed one grows with their product.
Instead, a listed name is cut into one part more than the edits allowed. Edits
can't touch all parts, so at least one stands unchanged in any name that close,
shifted by no more places than there are edits. Equal parts are found by a
join; only names that share one are compared.

The catalogue side of each join asks for a merge join: a few compressed
columns look small enough to broadcast, but hold every name, and every part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from storepulse.session import materialize

#: Edits allowed for names from so many characters on; shorter names are never matched.
ALLOWED_EDITS = {5: 1, 10: 2}


def fold_name(name: Column | str) -> Column:
    """A name without differences in case and white space."""
    return F.regexp_replace(F.lower(name), r"(?U)\s+", "")


def _part(length: Column, parts: int, number: Column) -> tuple[Column, Column]:
    """Start (from 0) and length of a part of a name cut into nearly equal ones, the longer ones last."""
    short = F.floor(length / parts).cast("int")
    first_long = F.lit(parts) - length % parts
    return number * short + F.greatest(number - first_long, F.lit(0)), short + (number >= first_long).cast("int")


def _numbers(first: int, last: int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def _pieces(listed: DataFrame, edits: int) -> DataFrame:
    """The parts of each listed name: ``listed``, ``digits``, ``size``, ``part``, ``piece``."""
    start, length = _part(F.col("size"), edits + 1, F.col("part"))
    return (listed.select("listed", "digits", F.length("listed").alias("size")).where(F.col("size") > edits)
            .select("*", _numbers(0, edits).alias("part"))
            .select("*", F.substring("listed", start + 1, length).alias("piece")))


def _probes(wanted: DataFrame, edits: int) -> DataFrame:
    """What each part of a listed name within ``edits`` may look like: all pieces of a wanted name that could be it."""
    start, length = _part(F.col("size"), edits + 1, F.col("part"))
    at = start + F.col("shift")
    return (wanted.select("wanted", "digits", _numbers(-edits, edits).alias("longer"))
            .select("wanted", "digits", (F.length("wanted") + F.col("longer")).alias("size"))
            .select("*", _numbers(0, edits).alias("part")).select("*", _numbers(-edits, edits).alias("shift"))
            .where((at >= 0) & (at + length <= F.length("wanted")))
            .select("wanted", "digits", "size", "part", F.substring("wanted", at + 1, length).alias("piece")).distinct())


def closest_names(wanted: DataFrame, listed: DataFrame, allowed: dict[int, int] = ALLOWED_EDITS) -> DataFrame:
    """For each name of ``wanted`` all names of ``listed`` at the least distance.

    Both have one column of distinct folded names, ``wanted`` and ``listed``.
    The distance (``edits``) counts inserted, deleted and replaced characters.
    Names with other digits or digits in another order are never the same.
    """
    digits = lambda c: F.regexp_replace(c, "[^0-9]", "").alias("digits")
    listed = listed.select("listed", digits("listed"))
    found, above = None, None
    for least, edits in sorted(allowed.items(), reverse=True):
        size = F.length("wanted")
        fitting = wanted.where(size >= least if above is None else size.between(least, above - 1)).select("wanted", digits("wanted"))
        pairs = (_probes(fitting, edits).join(_pieces(listed, edits).hint("merge"), ["digits", "size", "part", "piece"])
                 .select("wanted", "listed", F.levenshtein("wanted", "listed", edits).alias("edits"))
                 .where("edits >= 0").distinct())
        found, above = pairs if found is None else found.unionByName(pairs), least
    found = materialize(found, "close-names")
    best = found.groupBy("wanted").agg(F.min("edits").alias("edits"))
    return found.join(best, ["wanted", "edits"])


def misspelt_review_apps(lost: DataFrame, names: DataFrame) -> DataFrame:
    """Reviewed names without a listing, with the listing probably meant.

    ``lost`` has the names (``app``) and their review counts, ``names`` the
    listed names (``listed``). Of several names at the least distance the least
    one is given, and ``candidates`` counts them.
    """
    lost = materialize(lost.select("app", "reviews", "valid_reviews", fold_name("app").alias("wanted")), "lost-names")
    folded = names.distinct().groupBy(fold_name("listed").alias("listed")).agg(
        F.min("listed").alias("catalogue_app"), F.count("listed").alias("spellings"))
    meant = (closest_names(lost.select("wanted").distinct(), folded.select("listed")).join(folded.hint("merge"), "listed")
             .groupBy("wanted", "edits").agg(F.min("catalogue_app").alias("catalogue_app"), F.sum("spellings").alias("candidates")))
    return lost.join(meant, "wanted").select("app", "reviews", "valid_reviews", "catalogue_app", "edits", "candidates")
