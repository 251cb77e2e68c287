"""Jobs that relate the rating log to genres through the genre bridge.

The bridge is reduced to one row per (movie, genre) with its multiplicity, so
"repeats multiply" stays exact without materialising repeated pairs. Where the
result is per movie and genre (means, histograms, top-rated), the rating log is
reduced per movie by a partial aggregation before the join, so the join never
sees a hot movie's raw rows. Where the result is per (genre, user), rating rows
get the list of their movie's genres and are dealt by user over as many tasks as
the log needs; each task then adds up its own users. Genres are compared exactly
as stored (case and spaces matter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions.columns import release_year, utc_month
from reelstats.operators.groups import collect_rows, numbered, tasks_for
from reelstats.operators.joins import DEFAULT_BROADCAST_ROWS, has_at_most
from reelstats.session import Materializer
from reelstats.plans.catalogue import RELEASE_DATE_SQL
from reelstats.sources import tables


def genre_weights(movie_genres: DataFrame) -> DataFrame:
    """One row per (movie_id, genre) with ``gw`` = number of bridge rows of that pair."""
    return movie_genres.groupBy("movie_id", "genre").agg(F.count(F.lit(1)).alias("gw"))


def genre_members(movie_genres: DataFrame) -> DataFrame:
    """Distinct (movie_id, genre): a movie is in a genre once however often it is listed."""
    return movie_genres.select("movie_id", "genre").distinct()


def with_genres(rated: DataFrame, dims: DataFrame) -> DataFrame:
    """``rated`` paired with the rows of ``dims`` of its movie, without ``movie_id``; a user's pairs are in one task.

    A movie's rows of ``dims`` travel as one list until the ratings are dealt by user. The number of tasks
    follows the number of ratings, so what a task adds up for its users doesn't grow with the log. Ratings
    are not sorted by movie either, which would take much memory for a movie with a large part of them.
    """
    fields = [c for c in dims.columns if c != "movie_id"]
    lists = dims.groupBy("movie_id").agg(F.collect_list(F.struct(*fields)).alias("_dims"))
    lists = F.broadcast(lists) if has_at_most(lists, DEFAULT_BROADCAST_ROWS) else lists.hint("shuffle_hash")
    kept = [c for c in rated.columns if c != "movie_id"]
    dealt = rated.join(lists, "movie_id").select(*kept, "_dims").repartition(tasks_for(rated), "user_id")
    return dealt.select(*kept, F.inline("_dims"))


def movie_means(ratings: DataFrame) -> DataFrame:
    """Per movie id of the rating log: rows, non-null ratings, their sum and mean."""
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rating").alias("n_ratings"),
        F.sum("rating").alias("sum_rating"),
        F.avg("rating").alias("mean_rating"),
    )


def genre_rating_stats(ratings: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Per genre: mean of the movies' mean ratings, and the number of (movie, bridge row) pairs.

    Each movie weighs the same however many ratings it has; a repeated bridge
    row pairs again; movies whose ratings are all null count in ``total_movies``
    but not in the mean.
    """
    m = movie_means(ratings).select("movie_id", "mean_rating")
    w = genre_weights(movie_genres)
    return (
        m.join(w, "movie_id")
        .groupBy("genre")
        .agg(
            F.try_divide(
                F.sum(F.col("mean_rating") * F.col("gw")),
                F.sum(F.when(F.col("mean_rating").isNotNull(), F.col("gw"))).cast("double"),
            ).alias("mean_rating"),
            F.sum("gw").cast("long").alias("total_movies"),
        )
        .orderBy("genre")
    )


GENRE_RATING_STATS_SQL = """
SELECT g.genre, avg(m.mean_rating) AS mean_rating, count(*) AS total_movies
FROM (SELECT movie_id, avg(rating) AS mean_rating FROM ratings GROUP BY movie_id) m
JOIN movie_genres g ON m.movie_id = g.movie_id
GROUP BY g.genre ORDER BY g.genre
"""


def genre_user_stats(ratings: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Per (genre, user): number of rating-bridge pairs, lowest and highest non-null rating."""
    rated = ratings.where(F.col("user_id").isNotNull()).select("user_id", "movie_id", "rating")
    return (
        with_genres(rated, genre_weights(movie_genres))
        .groupBy("genre", "user_id")
        .agg(
            F.sum("gw").cast("long").alias("n_ratings"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
    )


GENRE_USER_STATS_SQL = """
SELECT g.genre, r.user_id, count(*) AS n_ratings, min(r.rating) AS min_rating, max(r.rating) AS max_rating
FROM ratings r JOIN movie_genres g ON r.movie_id = g.movie_id
GROUP BY g.genre, r.user_id
"""


def movie_representatives(movies: DataFrame) -> DataFrame:
    """Per catalogue movie id: its number of rows and the row that wins a tie.

    Between two catalogue rows of one movie the higher popularity wins (null
    loses), then the greater title. ``rep`` is ``struct(popularity, title)``.
    """
    return movies.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_cat"), F.max(F.struct("popularity", "title")).alias("rep")
    )


def _extreme_structs(hi: str = "hi", lo: str = "lo"):
    """Ordering structs for the best and worst candidate of a (genre, user).

    best: highest rating, then higher popularity (null loses), then greater title.
    worst: lowest rating, then the same tie-breaks; the rating is negated so that
    both are a ``max``.
    """
    has = F.col("rep").isNotNull()
    best = F.when(
        has & F.col(hi).isNotNull(),
        F.struct(F.col(hi).alias("r"), F.col("rep.popularity").alias("p"), F.col("rep.title").alias("t")),
    )
    worst = F.when(
        has & F.col(lo).isNotNull(),
        F.struct((-F.col(lo)).alias("r"), F.col("rep.popularity").alias("p"), F.col("rep.title").alias("t")),
    )
    return best, worst


def genre_user_extremes(ratings: DataFrame, movie_genres: DataFrame, movies: DataFrame) -> DataFrame:
    """Per (genre, user): pairs, and the best and worst rated catalogue movie with their popularity.

    Between equally rated movies the higher popularity wins (null loses), then the greater title. Each
    movie first gets its place in that order as a number, so that hash aggregates find the winners
    and titles are joined to the results only.
    """
    store = Materializer(ratings.sparkSession, "movie_order")
    reps = movie_representatives(movies).select("movie_id", "rep.popularity", "rep.title")
    reps = store.save(numbered(reps, ["popularity", "title"], store))
    store.release(keep=1)
    dims = genre_weights(movie_genres).join(reps.select("movie_id", "ix"), "movie_id", "left")
    rated = ratings.where(F.col("user_id").isNotNull()).select("user_id", "movie_id", "rating")
    per_value = (
        with_genres(rated, dims)
        .groupBy("genre", "user_id", F.when(F.col("ix").isNotNull(), F.col("rating")).alias("rating"))
        .agg(F.sum("gw").alias("n"), F.max("ix").alias("ix"))
    )
    extremes = per_value.groupBy("genre", "user_id").agg(
        F.sum("n").cast("long").alias("n_ratings"),
        F.max("rating").alias("best_rating"),
        F.max_by("ix", "rating").alias("best"),
        F.min("rating").alias("worst_rating"),
        F.min_by("ix", "rating").alias("worst"),
    )
    for end in ("best", "worst"):
        names = {"ix": end, "title": f"{end}_title", "popularity": f"{end}_popularity"}
        extremes = extremes.join(reps.select(*names).withColumnsRenamed(names), end, "left")
    ends = [f"{end}_{x}" for end in ("best", "worst") for x in ("title", "rating", "popularity")]
    return extremes.select("genre", "user_id", "n_ratings", *ends)


GENRE_USER_EXTREMES_SQL = """
WITH pairs AS (
  SELECT r.user_id, r.movie_id, r.rating, g.genre FROM ratings r JOIN movie_genres g ON r.movie_id = g.movie_id
), cnt AS (SELECT genre, user_id, count(*) AS n FROM pairs GROUP BY genre, user_id),
cand AS (
  SELECT p.genre, p.user_id, p.rating, m.popularity, m.title
  FROM pairs p JOIN movies m ON p.movie_id = m.movie_id WHERE p.rating IS NOT NULL
), b AS (
  SELECT *, row_number() OVER (PARTITION BY genre, user_id
                               ORDER BY rating DESC, popularity DESC NULLS LAST, title DESC) AS rn FROM cand
), w AS (
  SELECT *, row_number() OVER (PARTITION BY genre, user_id
                               ORDER BY rating ASC, popularity DESC NULLS LAST, title DESC) AS rn FROM cand
)
SELECT c.genre, c.user_id, c.n AS n_ratings,
       b.title AS best_title, b.rating AS best_rating, b.popularity AS best_popularity,
       w.title AS worst_title, w.rating AS worst_rating, w.popularity AS worst_popularity
FROM cnt c
LEFT JOIN b ON b.genre = c.genre AND b.user_id = c.user_id AND b.rn = 1
LEFT JOIN w ON w.genre = c.genre AND w.user_id = c.user_id AND w.rn = 1
"""


def top_reviewer_by_genre(
    ratings: DataFrame,
    movie_genres: DataFrame,
    movies: DataFrame,
    count_after_join: bool = False,
) -> DataFrame:
    """Per genre, the most active user with their best and worst rated movie there.

    1. Count pairs per (genre, user): each rating row joins its movie's bridge
       multiplicities and a hash aggregate sums them. With ``count_after_join``
       each pair counts once per catalogue row of its movie.
    2. Keep the users at the genre's maximum count (all ties): the maximum is a
       per-genre aggregate joined back, not a window over a whole genre.
    3. Write the leaders to the work folder. Cut the rating log to the leaders'
       users with a semi join (Spark knows the written table's size in bytes and
       broadcasts it when small), join those rows to the
       raw bridge and catalogue rows and take each leader's best and worst
       candidate; the catalogue is not reduced as a whole.
    4. Choose one user per genre: higher best rating, higher best popularity,
       lower worst rating, higher worst popularity, then lower user id.
    """
    rated = ratings.where(F.col("user_id").isNotNull())
    weights = genre_weights(movie_genres)
    reps = movie_representatives(movies)
    if count_after_join:
        weights = weights.join(reps.select("movie_id", "n_cat"), "movie_id")
        weights = weights.select("movie_id", "genre", (F.col("gw") * F.col("n_cat")).alias("gw"))
    counts = (
        with_genres(rated.select("user_id", "movie_id"), weights)
        .groupBy("genre", "user_id")
        .agg(F.sum("gw").cast("long").alias("n_ratings"))
    )
    top = counts.groupBy("genre").agg(F.max("n_ratings").alias("n_ratings"))
    leaders = Materializer(ratings.sparkSession, "leaders").save(
        counts.join(top, ["genre", "n_ratings"]).where(F.col("n_ratings") > 0)
    )
    leader_users = leaders.select("user_id").distinct()
    leader_pairs = leaders.select("genre", "user_id")
    # Leaders' rated rows only, joined to their raw bridge and catalogue rows: a
    # repeated bridge row or catalogue row cannot change a maximum, so neither
    # table needs to be reduced first.
    cand = (
        rated.where(F.col("rating").isNotNull())
        .join(leader_users, "user_id", "left_semi")
        .select("user_id", "movie_id", F.col("rating").alias("hi"), F.col("rating").alias("lo"))
        .join(movie_genres.select("movie_id", "genre"), "movie_id")
        .join(leader_pairs, ["genre", "user_id"], "left_semi")
        .join(movies.select("movie_id", F.struct("popularity", "title").alias("rep")), "movie_id")
    )
    best, worst = _extreme_structs()
    ext = (
        cand.groupBy("genre", "user_id")
        .agg(F.max(best).alias("b"), F.max(worst).alias("w"))
        .join(leaders, ["genre", "user_id"])
    )
    order = F.struct(
        (-F.col("b.r")).alias("k1"),
        F.col("b.p").isNull().alias("k2"),
        (-F.col("b.p")).alias("k3"),
        (-F.col("w.r")).alias("k4"),
        F.col("w.p").isNull().alias("k5"),
        (-F.col("w.p")).alias("k6"),
        F.col("user_id").alias("k7"),
        F.col("n_ratings"),
        F.col("b.t").alias("best_title"),
        F.col("b.r").alias("best_rating"),
        F.col("w.t").alias("worst_title"),
        (-F.col("w.r")).alias("worst_rating"),
    )
    chosen = ext.groupBy("genre").agg(F.min(order).alias("x"))
    return chosen.select(
        "genre",
        F.col("x.k7").alias("user_id"),
        F.col("x.n_ratings").alias("n_ratings"),
        F.col("x.best_title").alias("best_title"),
        F.col("x.best_rating").alias("best_rating"),
        F.col("x.worst_title").alias("worst_title"),
        F.col("x.worst_rating").alias("worst_rating"),
    ).orderBy("genre")


def _top_reviewer_sql(count_expr: str, count_join: str) -> str:
    return f"""
WITH pairs AS (
  SELECT r.user_id, r.movie_id, r.rating, g.genre FROM ratings r JOIN movie_genres g ON r.movie_id = g.movie_id
), cnt AS (
  SELECT p.genre, p.user_id, {count_expr} AS n FROM pairs p {count_join} GROUP BY p.genre, p.user_id
), lead AS (
  SELECT c.* FROM cnt c JOIN (SELECT genre, max(n) AS mx FROM cnt GROUP BY genre) t
    ON c.genre = t.genre AND c.n = t.mx
), cand AS (
  SELECT p.genre, p.user_id, p.rating, m.popularity, m.title
  FROM pairs p JOIN lead l ON p.genre = l.genre AND p.user_id = l.user_id
  JOIN movies m ON p.movie_id = m.movie_id WHERE p.rating IS NOT NULL
), b AS (
  SELECT *, row_number() OVER (PARTITION BY genre, user_id
                               ORDER BY rating DESC, popularity DESC NULLS LAST, title DESC) AS rn FROM cand
), w AS (
  SELECT *, row_number() OVER (PARTITION BY genre, user_id
                               ORDER BY rating ASC, popularity DESC NULLS LAST, title DESC) AS rn FROM cand
), x AS (
  SELECT l.genre, l.user_id, l.n, b.title AS bt, b.rating AS br, b.popularity AS bp,
         w.title AS wt, w.rating AS wr, w.popularity AS wp
  FROM lead l JOIN b ON b.genre = l.genre AND b.user_id = l.user_id AND b.rn = 1
  JOIN w ON w.genre = l.genre AND w.user_id = l.user_id AND w.rn = 1
), y AS (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY br DESC, bp DESC NULLS LAST, wr ASC,
                                                          wp DESC NULLS LAST, user_id) AS rn FROM x
)
SELECT genre, user_id, n AS n_ratings, bt AS best_title, br AS best_rating, wt AS worst_title, wr AS worst_rating
FROM y WHERE rn = 1 ORDER BY genre
"""


TOP_REVIEWER_BY_GENRE_SQL = _top_reviewer_sql("count(*)", "")
TOP_REVIEWER_BY_GENRE_AFTER_JOIN_SQL = _top_reviewer_sql(
    "count(*)", "JOIN movies mm ON p.movie_id = mm.movie_id"
)


def genres_per_movie(movie_genres: DataFrame) -> DataFrame:
    """Per movie id of the bridge: its sorted distinct genres and its number of bridge rows."""
    return collect_rows(movie_genres, "movie_id", "genre", distinct=True, name="genres")


GENRES_PER_MOVIE_SQL = """
SELECT movie_id, list_sort(list_distinct(list(genre))) AS genres, count(*) AS n_rows
FROM movie_genres GROUP BY movie_id
"""


def genre_rating_histogram(ratings: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Per (genre, rating value): number of (non-null rating, genre membership) pairs."""
    per_value = (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("movie_id", "rating")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return (
        per_value.join(genre_members(movie_genres), "movie_id")
        .groupBy("genre", "rating")
        .agg(F.sum("c").cast("long").alias("n"))
    )


GENRE_RATING_HISTOGRAM_SQL = """
SELECT g.genre, r.rating, count(*) AS n
FROM ratings r JOIN (SELECT DISTINCT movie_id, genre FROM movie_genres) g ON r.movie_id = g.movie_id
WHERE r.rating IS NOT NULL GROUP BY g.genre, r.rating
"""


def user_genre_profile(ratings: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Per (user, genre): rated pairs, their mean, and their share of the user's non-null ratings."""
    rated = ratings.where(F.col("rating").isNotNull() & F.col("user_id").isNotNull())
    totals = rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("total"))
    per_genre = (
        with_genres(rated.select("user_id", "movie_id", "rating"), genre_members(movie_genres))
        .groupBy("user_id", "genre")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("s"))
    )
    return per_genre.join(totals, "user_id").select(
        "user_id",
        "genre",
        "n_ratings",
        (F.col("s") / F.col("n_ratings").cast("double")).alias("mean_rating"),
        (F.col("n_ratings").cast("double") / F.col("total").cast("double")).alias("share"),
    )


USER_GENRE_PROFILE_SQL = """
WITH r AS (SELECT * FROM ratings WHERE rating IS NOT NULL),
t AS (SELECT user_id, count(*) AS total FROM r GROUP BY user_id)
SELECT r.user_id, g.genre, count(*) AS n_ratings, avg(r.rating) AS mean_rating,
       CAST(count(*) AS DOUBLE) / any_value(t.total) AS share
FROM r JOIN (SELECT DISTINCT movie_id, genre FROM movie_genres) g ON r.movie_id = g.movie_id
JOIN t ON t.user_id = r.user_id
GROUP BY r.user_id, g.genre
"""


def monthly_ratings_per_genre(ratings: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Per (genre, UTC month of rated_at): pairs, distinct raters and mean non-null rating."""
    rated = ratings.select("movie_id", utc_month("rated_at").alias("month"), "user_id", "rating")
    per_user = (
        with_genres(rated, genre_members(movie_genres))
        .groupBy("genre", "month", "user_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count("rating").alias("rated"), F.sum("rating").alias("s"))
    )
    return per_user.groupBy("genre", "month").agg(
        F.sum("n").alias("n_ratings"),
        F.count("user_id").alias("n_users"),
        F.try_divide(F.sum("s"), F.sum("rated").cast("double")).alias("mean_rating"),
    )


MONTHLY_RATINGS_PER_GENRE_SQL = """
SELECT g.genre, CAST(date_trunc('month', timezone('UTC', r.rated_at)) AS DATE) AS month,
       count(*) AS n_ratings, count(DISTINCT r.user_id) AS n_users, avg(r.rating) AS mean_rating
FROM ratings r JOIN (SELECT DISTINCT movie_id, genre FROM movie_genres) g ON r.movie_id = g.movie_id
GROUP BY 1, 2
"""


def top_rated_movies_per_genre(
    ratings: DataFrame, movie_genres: DataFrame, min_ratings: int = 50, k: int = 10
) -> DataFrame:
    """Per genre, the ``k`` best-rated movies among those with at least ``min_ratings`` ratings.

    Order: mean rating descending, rating count descending, movie id ascending.
    The rank filter lets Spark cut each genre to ``k`` rows per task before the
    shuffle (a window group limit), so no task sorts a whole genre.
    """
    m = (
        movie_means(ratings)
        .where(F.col("n_ratings") >= min_ratings)
        .select("movie_id", "mean_rating", "n_ratings")
    )
    w = Window.partitionBy("genre").orderBy(F.desc("mean_rating"), F.desc("n_ratings"), F.asc("movie_id"))
    return (
        m.join(genre_members(movie_genres), "movie_id")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("genre", F.col("rank").cast("int"), "movie_id", "mean_rating", "n_ratings")
    )


TOP_RATED_MOVIES_PER_GENRE_SQL = """
WITH m AS (SELECT movie_id, avg(rating) AS mean_rating, count(rating) AS n_ratings
           FROM ratings GROUP BY movie_id HAVING count(rating) >= 50),
x AS (SELECT g.genre, m.*, row_number() OVER (PARTITION BY g.genre
                ORDER BY m.mean_rating DESC, m.n_ratings DESC, m.movie_id) AS rank
      FROM m JOIN (SELECT DISTINCT movie_id, genre FROM movie_genres) g ON m.movie_id = g.movie_id)
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, mean_rating, n_ratings FROM x WHERE rank <= 10
"""


def popularity_rating_correlation(ratings: DataFrame, movie_genres: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre: Pearson correlation across movies of popularity and mean rating.

    A movie's popularity is its largest non-null catalogue popularity. Null when
    fewer than two movies or either variable is constant.
    """
    pop = movies.groupBy("movie_id").agg(F.max("popularity").alias("popularity"))
    mean = movie_means(ratings).select("movie_id", "mean_rating")
    both = pop.join(mean, "movie_id").where(F.col("popularity").isNotNull() & F.col("mean_rating").isNotNull())
    agg = both.join(genre_members(movie_genres), "movie_id").groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.corr("popularity", "mean_rating").alias("c"),
        F.var_pop("popularity").alias("vp"),
        F.var_pop("mean_rating").alias("vm"),
    )
    ok = (F.col("n_movies") >= 2) & (F.col("vp") > 0) & (F.col("vm") > 0)
    return agg.select("genre", "n_movies", F.when(ok, F.col("c")).alias("correlation"))


POPULARITY_RATING_CORRELATION_SQL = """
WITH p AS (SELECT movie_id, max(popularity) AS popularity FROM movies GROUP BY movie_id),
m AS (SELECT movie_id, avg(rating) AS mean_rating FROM ratings GROUP BY movie_id),
b AS (SELECT p.movie_id, p.popularity, m.mean_rating FROM p JOIN m ON p.movie_id = m.movie_id
      WHERE p.popularity IS NOT NULL AND m.mean_rating IS NOT NULL)
SELECT g.genre, count(*) AS n_movies,
       CASE WHEN count(*) >= 2 AND var_pop(b.popularity) > 0 AND var_pop(b.mean_rating) > 0
            THEN corr(b.popularity, b.mean_rating) END AS correlation
FROM b JOIN (SELECT DISTINCT movie_id, genre FROM movie_genres) g ON b.movie_id = g.movie_id
GROUP BY g.genre
"""


def rating_stats_by_release_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per release year: rated movies, rating rows paired with the year, mean non-null rating."""
    years = (
        movies.select("movie_id", release_year("released").alias("year"))
        .where(F.col("year").isNotNull())
        .distinct()
    )
    per_movie = movie_means(ratings).select("movie_id", "n_rows", "n_ratings", "sum_rating")
    return (
        per_movie.join(years, "movie_id")
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_movies"),
            F.sum("n_rows").cast("long").alias("n_ratings"),
            F.try_divide(F.sum("sum_rating"), F.sum("n_ratings").cast("double")).alias("mean_rating"),
        )
        .select(F.col("year").cast("int"), "n_movies", "n_ratings", "mean_rating")
    )


RATING_STATS_BY_RELEASE_YEAR_SQL = f"""
WITH y AS (SELECT DISTINCT movie_id, CAST(year({RELEASE_DATE_SQL}) AS INTEGER) AS year FROM movies
           WHERE ({RELEASE_DATE_SQL}) IS NOT NULL)
SELECT y.year, count(DISTINCT r.movie_id) AS n_movies, count(*) AS n_ratings, avg(r.rating) AS mean_rating
FROM ratings r JOIN y ON r.movie_id = y.movie_id GROUP BY y.year
"""


def approx_distinct_raters_per_genre(ratings: DataFrame, movie_genres: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct users per genre, from mergeable HyperLogLog sketches.

    One sketch per movie is built by a partial aggregation over the rating log;
    the per-movie sketches (one small row per movie) are joined to the genre
    membership and unioned per genre. With ``lg_k=14`` the relative standard
    error is below 1%.
    """
    per_movie = ratings.where(F.col("user_id").isNotNull()).groupBy("movie_id").agg(
        F.hll_sketch_agg("user_id", lg_k).alias("sk")
    )
    return (
        per_movie.join(genre_members(movie_genres), "movie_id")
        .groupBy("genre")
        .agg(F.hll_union_agg("sk", True).alias("sk"))
        .select("genre", F.hll_sketch_estimate("sk").cast("double").alias("est_users"))
    )


APPROX_DISTINCT_RATERS_PER_GENRE_SQL = """
SELECT g.genre, CAST(count(DISTINCT r.user_id) AS DOUBLE) AS est_users
FROM ratings r JOIN movie_genres g ON r.movie_id = g.movie_id GROUP BY g.genre
"""


def approx_median_rating_per_genre(ratings: DataFrame, movie_genres: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per genre: exact number of (non-null rating, bridge row) pairs and an approximate median.

    ``percentile_approx`` keeps a mergeable quantile summary per genre and task,
    returns a value that occurs in the data and has a rank error of at most
    ``1 / accuracy``.
    """
    rated = ratings.where(F.col("rating").isNotNull()).select("movie_id", "rating")
    pairs = rated.join(movie_genres.select("movie_id", "genre"), "movie_id")
    return pairs.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.percentile_approx("rating", 0.5, accuracy).alias("approx_median"),
    )


# Runners.


def genre_summary_keywords(movies: DataFrame, movie_genres: DataFrame, top: int = 20) -> DataFrame:
    """Per genre, the words whose share of its movies' summaries most exceeds their share of all summaries.

    A word counts once for each distinct movie and summary. Its score is the number of summaries of the
    genre with it, times the logarithm of the ratio of the two shares. Only counts are joined, never texts.
    """
    docs = movies.where(F.col("summary").isNotNull()).select("movie_id", "summary").distinct()
    found = F.array_distinct(F.regexp_extract_all(F.lower("summary"), F.lit(r"([\p{L}\p{Nd}]+)"), 1))
    words = docs.select("movie_id", F.explode(found).alias("word"))
    listed = movie_genres.select("movie_id", "genre").distinct()
    in_genre = words.join(listed, "movie_id").groupBy("genre", "word").agg(F.count("*").alias("n_docs"))
    everywhere = words.groupBy("word").agg(F.count("*").alias("_d"))
    sizes = docs.join(listed, "movie_id").groupBy("genre").agg(F.count("*").alias("_g"))
    total = docs.agg(F.count("*")).first()[0]
    score = F.round(F.col("n_docs") * F.log((F.col("n_docs") / F.col("_g")) / (F.col("_d") / F.lit(total))), 6)
    scored = in_genre.join(everywhere, "word").join(sizes, "genre").withColumn("score", score).where("score > 0")
    rank = F.row_number().over(Window.partitionBy("genre").orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= top).select("genre", "rank", "word", "n_docs", "score")


GENRE_SUMMARY_KEYWORDS_SQL = r"""
WITH docs AS (SELECT DISTINCT movie_id, summary FROM movies WHERE summary IS NOT NULL),
words AS (SELECT movie_id, unnest(list_distinct(regexp_extract_all(lower(summary), '[\p{L}\p{Nd}]+'))) AS word FROM docs),
listed AS (SELECT DISTINCT movie_id, genre FROM movie_genres),
g AS (SELECT genre, count(*) AS g FROM docs JOIN listed USING (movie_id) GROUP BY genre),
d AS (SELECT word, count(*) AS d FROM words GROUP BY word),
n AS (SELECT genre, word, count(*) AS n_docs FROM words JOIN listed USING (movie_id) GROUP BY genre, word),
scored AS (
  SELECT genre, word, n_docs, round(n_docs * ln((n_docs / g) / (d / (SELECT count(*) FROM docs))), 6) AS score
  FROM n JOIN g USING (genre) JOIN d USING (word)
)
SELECT genre, rank, word, n_docs, score
FROM (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY score DESC, word)::INT AS rank FROM scored WHERE score > 0)
WHERE rank <= 20
"""


def genre_rating_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return genre_rating_stats(tables.ratings(spark, root), tables.movie_genres(spark, root))


def genre_user_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return genre_user_stats(tables.ratings(spark, root), tables.movie_genres(spark, root))


def genre_user_extremes_job(spark: SparkSession, root: str) -> DataFrame:
    return genre_user_extremes(
        tables.ratings(spark, root), tables.movie_genres(spark, root), tables.movies(spark, root)
    )


def top_reviewer_by_genre_job(spark: SparkSession, root: str) -> DataFrame:
    return top_reviewer_by_genre(
        tables.ratings(spark, root), tables.movie_genres(spark, root), tables.movies(spark, root)
    )


def top_reviewer_by_genre_after_join_job(spark: SparkSession, root: str) -> DataFrame:
    return top_reviewer_by_genre(
        tables.ratings(spark, root),
        tables.movie_genres(spark, root),
        tables.movies(spark, root),
        count_after_join=True,
    )


def genres_per_movie_job(spark: SparkSession, root: str) -> DataFrame:
    return genres_per_movie(tables.movie_genres(spark, root))


def genre_rating_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return genre_rating_histogram(tables.ratings(spark, root), tables.movie_genres(spark, root))


def user_genre_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return user_genre_profile(tables.ratings(spark, root), tables.movie_genres(spark, root))


def monthly_ratings_per_genre_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_ratings_per_genre(tables.ratings(spark, root), tables.movie_genres(spark, root))


def top_rated_movies_per_genre_job(spark: SparkSession, root: str) -> DataFrame:
    return top_rated_movies_per_genre(tables.ratings(spark, root), tables.movie_genres(spark, root))


def popularity_rating_correlation_job(spark: SparkSession, root: str) -> DataFrame:
    return popularity_rating_correlation(
        tables.ratings(spark, root), tables.movie_genres(spark, root), tables.movies(spark, root)
    )


def rating_stats_by_release_year_job(spark: SparkSession, root: str) -> DataFrame:
    return rating_stats_by_release_year(tables.ratings(spark, root), tables.movies(spark, root))


def approx_distinct_raters_per_genre_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_raters_per_genre(tables.ratings(spark, root), tables.movie_genres(spark, root))


def approx_median_rating_per_genre_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_median_rating_per_genre(tables.ratings(spark, root), tables.movie_genres(spark, root))


def genre_summary_keywords_job(spark: SparkSession, root: str) -> DataFrame:
    return genre_summary_keywords(tables.movies(spark, root), tables.movie_genres(spark, root))
