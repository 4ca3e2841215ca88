"""The serving API's request log: validating and answering logged requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.numbers import valid_positive_digits
from cardledger.operators.search_index import substring_match_counts
from cardledger.workspace import checkpoint_root

LIST_ROUTE = "/api/cards"
MULTIVERSE_ROUTE = "/api/cards/:multiverseId"
ID_ROUTE = "/api/cards/id/:id"
NAME_ROUTE = "/api/cards/name/:name"
ARTIST_ROUTE = "/api/cards/artist/:artist"


def unique_requests(df: DataFrame) -> DataFrame:
    """One row per request_id; a line shipped twice repeats the whole row."""
    return df.dropDuplicates(["request_id"])


def invalid_page_requests(requests: DataFrame) -> DataFrame:
    """List requests whose page or page_size the API must reject.

    A value is valid when NULL or plain ASCII digits with value at least 1.
    """
    listed = unique_requests(requests.where(F.col("route") == LIST_ROUTE))
    flagged = listed.select(
        "request_id",
        "page",
        "page_size",
        (~valid_positive_digits("page")).alias("bad_page"),
        (~valid_positive_digits("page_size")).alias("bad_page_size"),
    )
    return flagged.where(F.col("bad_page") | F.col("bad_page_size"))


_KIND = {
    MULTIVERSE_ROUTE: "multiverse",
    ID_ROUTE: "id",
    NAME_ROUTE: "name",
    ARTIST_ROUTE: "artist",
}
DEFAULT_PAGE_SIZE = 100
# Answer tables (one row per distinct requested key) up to this many rows are broadcast.
MAX_BROADCAST_ANSWERS = 2_000_000


def _kind() -> Column:
    out = F.when(F.col("route") == LIST_ROUTE, F.lit("list"))
    for route, kind in _KIND.items():
        out = out.when(F.col("route") == route, F.lit(kind))
    return out


_EXACT = (("multiverse", "multiverseId"), ("id", "id"))
_SEARCH = (("name", "name"), ("artist", "artist"))


def lookup_answers(catalog: DataFrame, requests: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Result sizes of the lookup and search routes for the requested args.

    A request finds only catalog rows that agree with it in the columns ``within``, so several
    catalogs can be asked at once. Output: those columns, kind, key, n. ``kind`` is multiverse, id, name or artist; ``key``
    the arg as matched (lower-cased for searches). Exact lookups are one
    count per (kind, key) over the catalog; both searches share one pass of
    :func:`substring_match_counts`.
    """
    keys = [*within, "kind", "key"]
    wanted = requests.select(*keys).where(F.col("key").isNotNull()).distinct()
    exact_keys = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(c).alias("key")) for k, c in _EXACT]))
    exact_counts = (
        catalog.select(*within, exact_keys.alias("e"))
        .select(*within, "e.kind", "e.key")
        .where(F.col("key").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    exact = (
        wanted.where(F.col("kind").isin(*[k for k, _ in _EXACT]))
        .join(exact_counts, keys, "left")
        .select(*keys, F.coalesce(F.col("n"), F.lit(0)).alias("n"))
    )
    search_texts = F.explode(
        F.array(*[F.struct(F.lit(k).alias("kind"), F.lower(F.col(c)).alias("text")) for k, c in _SEARCH])
    )
    group = F.struct(*within, "kind").alias("group")
    texts = catalog.select(*within, search_texts.alias("t")).select(*within, "t.*").select(group, "text", F.lit(1).alias("weight"))
    needles = wanted.where(F.col("kind").isin(*[k for k, _ in _SEARCH])).select(
        group, F.col("key").alias("needle")
    )
    found = substring_match_counts(texts, needles).select("group.*", F.col("needle").alias("key"), "n")
    return exact.unionByName(found)


def keyed_requests(requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Requests with the route kind and the key their answer is looked up by."""
    kind = _kind()
    key = (
        F.when(kind.isin("name", "artist"), F.lower(F.col("arg")))
        .when(kind.isin("multiverse", "id"), F.col("arg"))
    )
    return requests.select("request_id", "route", "page", "page_size", kind.alias("kind"), key.alias("key"), *keep)


def unanswered_searches(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Searches that find no card: route, search_text (lower case), n_requests, n_clients,
    first_asked and last_asked.

    ``requests`` must already hold one row per request_id. Requests are summed per search
    before they meet the answers, so a very common search is one row there.
    """
    keyed = keyed_requests(requests, ["client_id", "received_at"]).where(F.col("kind").isin("name", "artist") & F.col("key").isNotNull())
    asked = keyed.groupBy("route", "kind", "key").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_distinct("client_id").alias("n_clients"),
        F.min("received_at").alias("first_asked"), F.max("received_at").alias("last_asked"),
    )
    missed = lookup_answers(catalog, keyed).where(F.col("n") == 0)
    found = asked.join(missed, ["kind", "key"])
    return found.select("route", F.col("key").alias("search_text"), "n_requests", "n_clients", "first_asked", "last_asked")


def answer_requests(
    requests: DataFrame, catalog: DataFrame, catalog_rows: int | Column, keep: Sequence[str] = (), within: Sequence[str] = ()
) -> DataFrame:
    """Answer each request: request_id, route, status, n_rows, and the request's ``keep`` columns.

    The answers are checkpointed to the session's checkpoint directory.
    ``requests`` must already hold one row per request_id. ``catalog`` needs
    id, multiverseId, name and artist; ``catalog_rows`` is its row count. With columns ``within``
    (some of ``keep``) that tell several catalogs apart, each request is answered from its own.
    The list route's page and page_size must be NULL or digits with value at
    least 1 (page_size NULL means 100), else ``bad_request`` with NULL rows;
    a NULL page returns every row. Other routes are ``ok`` with their match
    count (0 when none).
    """
    checkpoint_root(requests.sparkSession)
    keyed = keyed_requests(requests, keep)
    # One row per distinct requested key: materialised once, counted, and
    # broadcast when small enough, so the request log joins without a shuffle.
    answers = lookup_answers(catalog, keyed, within).checkpoint()
    if answers.count() <= MAX_BROADCAST_ANSWERS:
        answers = F.broadcast(answers)
    # Requests without a key (the list route, NULL args, unknown routes) skip
    # the join: NULL keys would all hash to one reducer.
    has_key = F.col("key").isNotNull()
    looked_up = keyed.where(has_key).join(answers, [*within, "kind", "key"], "left").select(*keyed.columns, "n")
    joined = looked_up.unionByName(keyed.where(~has_key).withColumn("n", F.lit(None).cast("bigint")))
    valid = valid_positive_digits("page") & valid_positive_digits("page_size")
    page = F.col("page").try_cast("decimal(38,0)")
    size = F.coalesce(F.col("page_size").try_cast("decimal(38,0)"), F.when(F.col("page_size").isNull(), F.lit(DEFAULT_PAGE_SIZE)))
    start = F.try_multiply(page - F.lit(1), size)
    total = (catalog_rows if isinstance(catalog_rows, Column) else F.lit(catalog_rows)).cast("decimal(38,0)")
    page_rows = (
        F.when(F.col("page").isNull(), total)
        .when(page.isNull(), F.lit(0))
        .when(size.isNull(), F.when(page == 1, total).otherwise(F.lit(0)))
        .when(start.isNull(), F.lit(0))
        .otherwise(F.greatest(F.lit(0), F.least(size, total - start)))
    )
    is_list = F.col("kind") == "list"
    status = F.when(is_list & ~valid, F.lit("bad_request")).otherwise(F.lit("ok"))
    n_rows = (
        F.when(is_list & ~valid, F.lit(None))
        .when(is_list, page_rows)
        .otherwise(F.coalesce(F.col("n"), F.lit(0)))
    )
    return joined.select("request_id", "route", status.alias("status"), n_rows.cast("bigint").alias("n_rows"), *keep)
