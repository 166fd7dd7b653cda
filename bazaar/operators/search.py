"""Catalogue searches: venues, properties, events, users, and one box over all three listing kinds.

Searches that a caller runs one at a time are plain filter, sort and limit
plans. `search_log_answers` answers every logged search at once: it reduces
the log to its distinct parameter sets, matches those against venues through
an equi-join on (city, category) buckets plus a residual text predicate, keeps
the top rows per parameter set with a ranking window, and joins the answers
back to the requests by parameter set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.columns import as_of_ts
from bazaar.operators.views import ticket_types_with_sales

VENUE_COLUMNS = ["venue_id", "name", "category", "city", "price_range", "avg_rating"]


def _given(v) -> bool:
    return v is not None and v != ""


def venue_sort_order(sort: str | None) -> list[Column]:
    """Sort keys: rating (default) descending with NULL first, newest, or price ascending with NULL last."""
    if sort == "newest":
        keys = [F.col("created_at").desc()]
    elif sort == "price":
        keys = [F.col("price_range").asc_nulls_last()]
    else:
        keys = [F.col("avg_rating").desc_nulls_first()]
    return keys + [F.col("venue_id").asc()]


def text_match(pattern: Column, *fields: str) -> Column:
    """Case-insensitive LIKE of `%pattern%` against any of the fields; % and _ in the pattern stay wildcards."""
    like = F.concat(F.lit("%"), F.replace(pattern, F.lit("\\"), F.lit("\\\\")), F.lit("%"))
    cond = None
    for f in fields:
        c = F.coalesce(F.ilike(F.col(f), like), F.lit(False))
        cond = c if cond is None else (cond | c)
    return cond


def venue_search(
    venues: DataFrame,
    search: str | None = None,
    city: str | None = None,
    category: str | None = "all",
    price_range: int | None = None,
    sort: str | None = "rating",
    limit: int = 30,
) -> DataFrame:
    """Live venues filtered by text, city, category and price range, ranked and cut to `limit`."""
    v = venues.filter(F.col("is_live"))
    if _given(city):
        v = v.filter(F.lower("city") == F.lower(F.lit(city)))
    if _given(category) and category != "all":
        v = v.filter(F.col("category") == category)
    if price_range is not None:
        v = v.filter(F.col("price_range") == price_range)
    if _given(search):
        v = v.filter(text_match(F.lit(search), "name", "description", "address", "neighbourhood"))
    order = venue_sort_order(sort)
    top = v.orderBy(*order).limit(limit)
    ranked = top.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).cast("int"))
    return ranked.select("rank", *VENUE_COLUMNS)


def _query_param(name: str) -> Column:
    """A percent-decoded query-string parameter; NULL when absent or empty."""
    raw = F.regexp_extract(F.col("path"), rf"[?&]{name}=([^&]*)", 1)
    decoded = F.try_url_decode(raw)
    return F.when(F.length(decoded) > 0, decoded)


def logged_venue_searches(api_requests: DataFrame) -> DataFrame:
    """Distinct logged venue searches with their parameters."""
    r = api_requests.filter(
        (F.col("method") == "GET") & F.col("path").startswith("/api/venues?") & (F.col("status_code") != 429)
    ).select("request_id", "path").distinct()
    return r.select(
        "request_id",
        _query_param("search").alias("search"),
        _query_param("city").alias("city"),
        _query_param("category").alias("category"),
        _query_param("sort").alias("sort"),
    )


def search_log_answers(api_requests: DataFrame, venues: DataFrame, limit: int = 30) -> DataFrame:
    """The venue list each logged search would have received, for every search at once."""
    searches = logged_venue_searches(api_requests)
    params = ["search", "city", "category", "sort"]
    combos = searches.select(*params).distinct()
    combos = combos.withColumn("_city_key", F.coalesce(F.lower("city"), F.lit("\u0000any"))).withColumn(
        "_cat_key", F.when(F.col("category").isNull() | (F.col("category") == "all"), F.lit("\u0000any")).otherwise(F.col("category"))
    )
    # Each live venue sits in four buckets: its own city or any city, times its own category or any category.
    live = venues.filter(F.col("is_live")).select(
        "venue_id", "name", "description", "address", "neighbourhood", "avg_rating", "created_at", "price_range",
        F.explode(F.array(F.lower("city"), F.lit("\u0000any"))).alias("_city_key"),
        F.col("category").alias("_venue_category"),
    ).withColumn("_cat_key", F.explode(F.array(F.col("_venue_category"), F.lit("\u0000any"))))
    matched = combos.join(live, ["_city_key", "_cat_key"]).filter(
        F.col("search").isNull() | text_match(F.col("search"), "name", "description", "address", "neighbourhood")
    )
    sort_key = (
        F.when(F.col("sort") == "newest", F.lit(0)).when(F.col("sort") == "price", F.lit(1)).otherwise(F.lit(2))
    )
    # One window serves all three sort modes: each mode leaves the other two keys constant.
    newest = F.when(sort_key == 0, F.col("created_at"))
    price = F.when(sort_key == 1, F.col("price_range"))
    rating = F.when(sort_key == 2, F.col("avg_rating"))
    combo_cols = [F.col(p) for p in params]
    w = Window.partitionBy(*combo_cols).orderBy(
        newest.desc_nulls_last(),
        F.when(sort_key == 1, F.col("price_range").isNull()).asc(),
        price.asc(),
        F.when(sort_key == 2, F.col("avg_rating").isNull()).desc(),
        rating.desc(),
        F.col("venue_id").asc(),
    )
    answers = matched.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= limit).select(
        *params, F.col("rank").cast("int"), "venue_id"
    )
    return searches.join(answers, [searches[p].eqNullSafe(answers[p]) for p in params]).select(
        searches["request_id"], "rank", "venue_id"
    )


def search_conversion(api_requests: DataFrame, venues: DataFrame, food_orders: DataFrame, reservations: DataFrame, days: int = 7) -> DataFrame:
    """Per place in the results of signed-in users' searches: venues shown, and those the searcher then ordered from or reserved.

    An order or reservation counts when it follows the search within so many days. Time is cut into blocks
    of that length. Such a visit lies in the search's own block, then the last one there comes after the search,
    or in the next block, then the first one there comes soon enough. So two times per user, venue and block do.
    """
    signed_in = api_requests.filter("user_id IS NOT NULL")
    length = days * 86_400_000_000
    at = lambda c: F.unix_micros(c)
    block = lambda c: F.floor(at(c) / F.lit(length)).alias("block")
    visits = food_orders.select("user_id", "venue_id", "created_at").unionByName(reservations.select("user_id", "venue_id", "created_at"))
    by_block = visits.groupBy("user_id", "venue_id", block("created_at")).agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"))
    own = by_block.select("user_id", "venue_id", "block", "last", F.lit(None).cast("timestamp").alias("next"))
    before = by_block.select("user_id", "venue_id", (F.col("block") - 1).alias("block"), F.lit(None).cast("timestamp").alias("last"), F.col("first").alias("next"))
    near = own.unionByName(before).groupBy("user_id", "venue_id", "block").agg(F.max("last").alias("last"), F.max("next").alias("next"))
    searches = signed_in.filter(F.col("path").startswith("/api/venues?")).select("request_id", "user_id", "received_at", block("received_at")).distinct()
    shown = search_log_answers(signed_in, venues).join(searches, "request_id").join(near, ["user_id", "venue_id", "block"], "left")
    converted = (F.col("last") > F.col("received_at")) | (at("next") - at("received_at") <= length)
    return shown.groupBy("rank").agg(F.count("*").alias("shown"), F.count_if(converted).alias("converted")).withColumn("rate", F.col("converted") / F.col("shown"))


def property_search(
    properties: DataFrame,
    stays: DataFrame,
    type: str | None = None,
    neighbourhood: str | None = None,
    min_price=None,
    max_price=None,
    guests: int | None = None,
    limit: int = 20,
    offset: int = 0,
) -> DataFrame:
    """Live approved properties within the filters, with confirmed stay counts, featured first."""
    p = properties.filter(F.col("is_live") & (F.col("status") == "approved"))
    if type is not None:
        p = p.filter(F.col("type") == type)
    if neighbourhood is not None:
        p = p.filter(F.lower("neighbourhood") == F.lower(F.lit(neighbourhood)))
    if min_price is not None:
        p = p.filter(F.col("base_price_per_night") >= F.lit(min_price))
    if max_price is not None:
        p = p.filter(F.col("base_price_per_night") <= F.lit(max_price))
    if guests is not None:
        p = p.filter(F.col("max_guests") >= guests)
    confirmed = stays.filter(F.col("booking_status") == "confirmed").groupBy("property_id").agg(
        F.count("*").alias("confirmed_stays")
    )
    j = p.join(confirmed, "property_id", "left").withColumn(
        "confirmed_stays", F.coalesce("confirmed_stays", F.lit(0)).cast("bigint")
    )
    order = [F.col("is_featured").desc(), F.col("avg_rating").desc_nulls_first(), F.col("property_id").asc()]
    page = j.orderBy(*order).offset(offset).limit(limit) if offset else j.orderBy(*order).limit(limit)
    ranked = page.withColumn(
        "rank", (F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)) + offset).cast("int")
    )
    return ranked.select(
        "rank", "property_id", "name", "type", "neighbourhood", "base_price_per_night", "avg_rating",
        "is_featured", "confirmed_stays",
    )


def upcoming_events(
    listings: DataFrame,
    merchants: DataFrame,
    venues: DataFrame,
    purchases: DataFrame,
    as_of: str | None = None,
    category: str | None = None,
    date: str | None = None,
    free: bool | None = None,
    limit: int = 20,
    offset: int = 0,
) -> DataFrame:
    """Approved events from the as-of day on, with organizer and ticket types, featured first then by date."""
    e = listings.filter((F.col("status") == "approved") & (F.col("event_date") >= F.to_date(as_of_ts(as_of))))
    if category is not None:
        e = e.filter(F.col("category") == category)
    if date is not None:
        e = e.filter(F.col("event_date") == F.to_date(F.lit(date)))
    if free is not None:
        e = e.filter(F.col("is_free") == F.lit(free))
    org = merchants.select(F.col("merchant_id").alias("organizer_id"), F.col("business_name").alias("_org"))
    ven = venues.select("venue_id", F.col("name").alias("_venue"))
    order = [F.col("is_featured").desc(), F.col("event_date").asc(), F.col("start_time").asc(), F.col("event_id").asc()]
    base = e.join(org, "organizer_id", "left").join(ven, "venue_id", "left").select(
        "event_id", "title", "category", "event_date", "start_time", "is_featured",
        F.coalesce("_org", "_venue").alias("organizer_name"),
    )
    page = base.orderBy(*order).offset(offset).limit(limit) if offset else base.orderBy(*order).limit(limit)
    page = page.join(ticket_types_with_sales(listings, purchases), "event_id", "left")
    ranked = page.withColumn(
        "rank", (F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)) + offset).cast("int")
    )
    return ranked.select(
        "rank", "event_id", "title", "category", "event_date", "start_time", "is_featured", "organizer_name", "types"
    )


def user_search(users: DataFrame, q: str | None, caller_id: int | None = None, limit: int = 10) -> DataFrame:
    """Other active users whose username or public id matches the whole pattern, ignoring case."""
    cols = ["user_id", "username", "public_id", "full_name"]
    if q is None or len(q) < 2:
        return users.select(*cols).limit(0)
    u = users.filter(F.col("is_active"))
    if caller_id is not None:
        u = u.filter(F.col("user_id") != caller_id)
    pat = F.lit(q.replace("\\", "\\\\"))
    u = u.filter(F.coalesce(F.ilike(F.col("username"), pat), F.lit(False)) | F.coalesce(F.ilike(F.col("public_id"), pat), F.lit(False)))
    return u.orderBy("user_id").limit(limit).select(*cols)


def search_all(venues: DataFrame, listings: DataFrame, properties: DataFrame, q: str | None, per_kind: int = 5) -> DataFrame:
    """Up to `per_kind` live substring matches of each listing kind, smallest ids first."""
    cols = ["kind", "rank", "id", "name"]
    if not q:
        return venues.select(
            F.lit("venue").alias("kind"), F.lit(0).alias("rank"), F.col("venue_id").alias("id"), "name"
        ).limit(0)
    pat = F.lit(q.replace("\\", "\\\\"))

    def top(df: DataFrame, kind: str, id_col: str, name_col: str, cond: Column) -> DataFrame:
        hits = df.filter(cond).select(F.col(id_col).alias("id"), F.col(name_col).alias("name")).orderBy("id").limit(per_kind)
        return hits.select(
            F.lit(kind).alias("kind"),
            F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("id")).cast("int").alias("rank"),
            "id",
            "name",
        )

    approved_live = F.col("is_live") & (F.col("status") == "approved")
    return (
        top(venues, "venue", "venue_id", "name", F.col("is_live") & text_match(pat, "name", "category"))
        .unionByName(top(listings, "event", "event_id", "title", approved_live & text_match(pat, "title", "description")))
        .unionByName(top(properties, "property", "property_id", "name", approved_live & text_match(pat, "name", "neighbourhood")))
        .select(*cols)
    )
