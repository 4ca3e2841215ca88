"""The nearest names for searches that find nothing, without comparing every search with every name.

Two texts at most two edits apart become equal once up to two characters are left out of
each. So every text is indexed under all its shortened forms, searches and names that share
one are candidates, and only these have their distance measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most edits between a search and a suggested name; the index leaves out as many characters.
MAX_DISTANCE = 2
#: A text has hundreds of shortened forms, which the size of the stored names doesn't tell, so
#: no process may be sent all forms or matches.
_JOIN = "merge"

# Leaves out the characters at two places; place 0 and the place after the last leave out none.
_SHORTENED = """
    array_distinct(flatten(transform(sequence(0, length({text})), i -> transform(sequence(i + 1, length({text}) + 1), j ->
        xxhash64(concat(substring({text}, 1, greatest(i - 1, 0)), substring({text}, i + 1, j - i - 1), substring({text}, j + 1)))))))
"""


def shortened_forms(text: str) -> Column:
    """Hashes of the text in column ``text`` with no, one or two characters left out."""
    return F.expr(_SHORTENED.format(text=text))


def _with_forms(texts: DataFrame, text: str) -> DataFrame:
    """The text column with each of its shortened forms; even few texts are dealt out over all cores for that."""
    spread = texts.select(text).repartition(3 * texts.sparkSession.sparkContext.defaultParallelism, text)
    return spread.select(text, F.explode(shortened_forms(text)).alias("form"))


def nearest_names(searches: DataFrame, names: DataFrame) -> DataFrame:
    """One row per distinct search_text: distance and suggestions, all names at the least distance.

    ``searches`` has search_text, ``names`` has name. The distance counts single characters to
    insert, delete or replace, in lower case. Without a name within MAX_DISTANCE edits it is
    NULL and suggestions are empty. Names that differ in case only are indexed once.
    """
    asked = searches.select("search_text").distinct().withColumn("asked", F.lower("search_text"))
    written = names.where(F.col("name").isNotNull()).groupBy(F.lower("name").alias("known")).agg(F.collect_set("name").alias("names"))
    by_search, by_name = _with_forms(asked.select("asked").distinct(), "asked"), _with_forms(written, "known")
    candidates = by_search.join(by_name.hint(_JOIN), "form").select("asked", "known").distinct()
    near = candidates.withColumn("distance", F.levenshtein("asked", "known")).where(F.col("distance") <= MAX_DISTANCE)
    by_distance = near.join(written.hint(_JOIN), "known").groupBy("asked", "distance").agg(F.flatten(F.collect_list("names")).alias("names"))
    found = by_distance.groupBy("asked").agg(F.min("distance").alias("distance"), F.min_by("names", "distance").alias("names"))
    empty = F.array().cast("array<string>")
    return asked.join(found.hint(_JOIN), "asked", "left").select("search_text", "distance", F.array_sort(F.coalesce("names", empty)).alias("suggestions"))


def misspelled(names: DataFrame) -> DataFrame:
    """search_text: every name of four or more characters in lower case without its third one."""
    lower = F.lower("name")
    shorter = F.concat(F.substring(lower, 1, 2), F.expr("substring(lower(name), 4)"))
    return names.where(F.length("name") >= 4).select(shorter.alias("search_text")).distinct()
