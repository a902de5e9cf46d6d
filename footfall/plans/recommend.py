"""Recommender jobs over ``ratings``, ``job_views`` and ``postings``.

Explicit ratings are cleaned to one value per (user, posting): the latest, ties to the
larger rating.  Job views become boolean has-viewed pairs.  From these the jobs build
co-occurrence counts and scores, user and item similarities, neighbourhoods, model scores
and top-N lists for every user in one run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import catalog as C
from footfall.operators import cooccurrence as CO
from footfall.operators import evaluate as E
from footfall.operators import neighbours as N
from footfall.operators import profiles as P
from footfall.operators import recommend as R
from footfall.operators import similarity as S
from footfall.session import read_table, stored
from footfall.sources import sinks
from footfall.sources.preferences import boolean_preferences as _boolean, clean_ratings

EXPIRY_CUTOFF = "2013-01-01"
BACKTEST_CUTOFF = "2013-01-13 00:00:00"


def rated(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned ratings P: (user_id, item_id, rating)."""
    return clean_ratings(read_table(spark, root, "ratings").select("user_id", "item_id", "rating", "rated_at"))


def viewed(spark: SparkSession, root: str) -> DataFrame:
    """Boolean preferences B: distinct (user_id, item_id) views with rating 1.0."""
    return _boolean(read_table(spark, root, "job_views").select("user_id", "item_id"))


# --- preferences and co-occurrence -------------------------------------------------------

def boolean_preferences(spark: SparkSession, root: str) -> DataFrame:
    """Has-viewed pairs, one per user and posting."""
    return viewed(spark, root)


def user_item_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each user's (item_id, rating) list sorted by item."""
    return CO.user_vectors(rated(spark, root))


def item_cooccurrence_counts(spark: SparkSession, root: str) -> DataFrame:
    """Users shared by every ordered item pair, diagonal included."""
    return CO.item_cooccurrence(rated(spark, root))


def cooccurrence_recommendation_scores(spark: SparkSession, root: str) -> DataFrame:
    """Co-occurrence scores of every reachable item for every user (rated items included).

    One vector is built for each user and keyed by item again, which feeds both the counts and
    the scores.
    """
    vectors = CO.user_vectors(rated(spark, root))
    return CO.cooccurrence_scores(stored(CO.item_postings(vectors), "item-postings"))


def cooccurrence_top3(spark: SparkSession, root: str) -> DataFrame:
    """Three best unrated items per user by co-occurrence score."""
    return R.recommend_top_n(CO.cooccurrence_scores(stored(rated(spark, root), "ratings"), n=3), 3)


def users_also_viewed(spark: SparkSession, root: str) -> DataFrame:
    """For each posting, the ten other postings most often viewed by the same users."""
    return CO.cooccurrence_counts_top(viewed(spark, root), 10)


def similar_postings_top5(spark: SparkSession, root: str) -> DataFrame:
    """For each posting, the five most similar postings by log-likelihood of their viewers."""
    sims = S.symmetric(S.similarity(viewed(spark, root), "loglikelihood", "item").select("a", "b", "similarity", "g2"))
    ranked = N.top_n(sims, "a", "b", "g2", 5)
    return ranked.select(F.col("a").alias("item_id"), F.col("rank").cast("int").alias("rank"),
                         F.col("b").alias("other_item_id"), "similarity")


def run_cooccurrence(spark: SparkSession, root: str, out: str) -> None:
    """Write ``user<TAB>item,score`` lines, replacing earlier output."""
    scores = cooccurrence_recommendation_scores(spark, root)
    sinks.write_lines(sinks.key_value_lines(scores, "user_id", ["item_id", "score"]), out, replace=True)


# --- catalog -------------------------------------------------------------------------------

def expired_postings(spark: SparkSession, root: str, cutoff: str = EXPIRY_CUTOFF) -> DataFrame:
    """Postings with a version dated before the cutoff."""
    return C.expired_items(read_table(spark, root, "postings"), cutoff)


def postings_catalog_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The current catalog: the newest version of each posting."""
    return C.latest_versions(read_table(spark, root, "postings"))


def posting_performance(spark: SparkSession, root: str) -> DataFrame:
    """How often each current posting was viewed, by how many users, and how it was rated."""
    views = (read_table(spark, root, "job_views").groupBy("item_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("item_id").agg(F.sum("n").alias("views"), F.count(F.lit(1)).alias("viewers")))
    ratings = rated(spark, root).groupBy("item_id").agg(F.count(F.lit(1)).alias("raters"), F.avg("rating").alias("mean_rating"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return (postings_catalog_upsert(spark, root).join(views, "item_id", "left").join(ratings, "item_id", "left")
            .select("item_id", "title", "company", "city", count("views"), count("viewers"), count("raters"), "mean_rating"))


def user_activity_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One line per user across views, ratings and follows, for segmenting users and winning them back."""
    edges = read_table(spark, root, "follows").withColumnsRenamed({"follower_id": "src", "followee_id": "dst"})
    return P.activity_profiles(read_table(spark, root, "job_views"), read_table(spark, root, "ratings"), edges,
                               postings_catalog_upsert(spark, root))


# --- similarities ---------------------------------------------------------------------------

def _sims(spark, root, method, axis):
    return S.named(S.similarity(rated(spark, root), method, axis).select("a", "b", "overlap", "similarity"), axis)


def item_similarity_pearson(spark: SparkSession, root: str) -> DataFrame:
    return _sims(spark, root, "pearson", "item")


def item_similarity_euclidean(spark: SparkSession, root: str) -> DataFrame:
    return _sims(spark, root, "euclidean", "item")


def item_similarity_cosine(spark: SparkSession, root: str) -> DataFrame:
    return _sims(spark, root, "cosine", "item")


def item_similarity_tanimoto(spark: SparkSession, root: str) -> DataFrame:
    return _sims(spark, root, "tanimoto", "item")


def item_similarity_loglikelihood(spark: SparkSession, root: str) -> DataFrame:
    return _sims(spark, root, "loglikelihood", "item")


def item_similarity_spearman(spark: SparkSession, root: str) -> DataFrame:
    return _sims(spark, root, "spearman", "item")


def item_similarity_cityblock(spark: SparkSession, root: str) -> DataFrame:
    return _sims(spark, root, "cityblock", "item")


def user_similarity_pearson(spark: SparkSession, root: str) -> DataFrame:
    return _sims(spark, root, "pearson", "user")


def user_similarity_euclidean(spark: SparkSession, root: str) -> DataFrame:
    return _sims(spark, root, "euclidean", "user")


def user_similarity_cosine(spark: SparkSession, root: str) -> DataFrame:
    return _sims(spark, root, "cosine", "user")


def user_similarity_tanimoto(spark: SparkSession, root: str) -> DataFrame:
    return _sims(spark, root, "tanimoto", "user")


def user_similarity_loglikelihood(spark: SparkSession, root: str) -> DataFrame:
    return _sims(spark, root, "loglikelihood", "user")


def user_similarity_spearman(spark: SparkSession, root: str) -> DataFrame:
    return _sims(spark, root, "spearman", "user")


def user_similarity_cityblock(spark: SparkSession, root: str) -> DataFrame:
    return _sims(spark, root, "cityblock", "user")


# --- neighbourhoods and models ----------------------------------------------------------------

def nearest_user_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Each viewer's two most similar other viewers by city-block similarity."""
    return N.cityblock_nearest(viewed(spark, root), 2).withColumn("rank", F.col("rank").cast("int"))


def threshold_user_neighbours(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """All user pairs with Euclidean rating similarity at or above the threshold."""
    return N.threshold_neighbours(S.similarity(rated(spark, root), "euclidean", "user"), threshold)


def _euclidean_neighbours(p: DataFrame, n: int = 2) -> DataFrame:
    return N.most_similar(p, "euclidean", n)


def user_based_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Ratings predicted from each user's two nearest users by Euclidean similarity."""
    p = rated(spark, root)
    return R.user_based_scores(p, _euclidean_neighbours(p, 2))


def user_based_boolean_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of unviewed postings from each viewer's two city-block neighbours."""
    b = viewed(spark, root)
    return R.user_based_boolean_scores(b, N.cityblock_nearest(b, 2))


def item_based_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Ratings predicted from the user's ratings of Euclidean-similar postings."""
    p = stored(rated(spark, root), "ratings")
    return R.item_based_scores(p, S.similarity(p, "euclidean", "item"))


def item_based_boolean_scores(spark: SparkSession, root: str) -> DataFrame:
    """Sum of log-likelihood similarities of unviewed postings to the viewed ones."""
    b = stored(viewed(spark, root), "views")
    return R.item_based_boolean_scores(b, S.similarity(b, "loglikelihood", "item"))


def slope_one_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Weighted Slope One predictions of unrated postings."""
    return R.slope_one_scores(stored(rated(spark, root), "ratings"))


def _job_lists(b: DataFrame, blocked: DataFrame | None) -> DataFrame:
    user_cb = R.user_based_boolean_scores(b, N.cityblock_nearest(b, 2))
    item_ll = R.item_based_boolean_scores(b, S.similarity(b, "loglikelihood", "item"), n=3, blocked=blocked)
    lists = [R.recommend_top_n(s, 3, blocked=blocked).withColumn("model", F.lit(name))
             for name, s in (("userCityBlock", user_cb), ("itemLoglikelihood", item_ll))]
    return lists[0].unionByName(lists[1]).select("user_id", "model", "rank", "item_id", "score")


def job_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Three postings per viewer from the user city-block and item log-likelihood models."""
    return _job_lists(stored(viewed(spark, root), "views"), None)


def recommendation_backtest(spark: SparkSession, root: str, cutoff: str = BACKTEST_CUTOFF) -> DataFrame:
    """How many of the postings that users opened after the cutoff did lists made from earlier views name?"""
    views = read_table(spark, root, "job_views").select("user_id", "item_id", "viewed_at")
    before = F.col("viewed_at") < F.lit(cutoff).cast("timestamp_ntz")
    seen = stored(_boolean(views.filter(before)), "views")
    later = _boolean(views.filter(~before)).join(seen, ["user_id", "item_id"], "left_anti")
    return E.hits_by_model(_job_lists(seen, None), seen, later, ["userCityBlock", "itemLoglikelihood"])


def run_job_recommendations(spark: SparkSession, root: str, out: str, cutoff: str | None = None) -> None:
    """Write one list of postings per viewer and model, empty where a model has nothing to offer.

    With ``cutoff``, postings that expired before that date are left out.  Replaces earlier output.
    """
    recs = job_recommendations(spark, root) if cutoff is None else fresh_job_recommendations(spark, root, cutoff)
    R.recommendation_lists(recs, viewed(spark, root)).write.mode("overwrite").parquet(out)


def fresh_job_recommendations(spark: SparkSession, root: str, cutoff: str = EXPIRY_CUTOFF) -> DataFrame:
    """The job recommendations with expired postings removed before the top three are taken."""
    blocked = stored(C.expired_items(read_table(spark, root, "postings"), cutoff), "expired")
    return _job_lists(stored(viewed(spark, root), "views"), blocked)


# Expected-result SQL (DuckDB).  CLEAN_RATINGS_SQL defines P (cleaned ratings) and B (distinct
# views); the similarity statements share one template per axis and method.
CLEAN_RATINGS_SQL = r"""
with p as (
  select user_id, item_id, arg_max(rating, (rated_at, rating)) as rating
  from ratings where rating is not null group by user_id, item_id
), b as (
  select distinct user_id, item_id, 1.0 as rating from job_views where item_id is not null
)
"""

BOOLEAN_PREFERENCES_SQL = CLEAN_RATINGS_SQL + "select user_id, item_id, rating from b"

POSTING_PERFORMANCE_SQL = CLEAN_RATINGS_SQL + r"""
, c as (select *, row_number() over (partition by item_id order by updated_at desc) as rn from postings)
select c.item_id, c.title, c.company, c.city,
       (select count(*) from job_views v where v.item_id = c.item_id) as views,
       (select count(distinct v.user_id) from job_views v where v.item_id = c.item_id) as viewers,
       (select count(*) from p where p.item_id = c.item_id) as raters, (select avg(p.rating) from p where p.item_id = c.item_id) as mean_rating
from c where rn = 1
"""

USER_ACTIVITY_SQL = CLEAN_RATINGS_SQL + r"""
, users as (select user_id from job_views union select user_id from ratings union select follower_id from follows union select followee_id from follows)
, seen as (select user_id, count(*) as views, count(distinct item_id) as postings_viewed from job_views group by 1)
, rated as (select user_id, count(*) as postings_rated, avg(rating) as mean_rating from p group by 1)
, active as (select user_id, max(t) as last_active from (select user_id, viewed_at as t from job_views union all select user_id, rated_at from ratings
             union all select follower_id, followed_at from follows) group by 1)
, c as (select item_id, arg_max(city, updated_at) as city from postings group by 1)
, cities as (select user_id, city, row_number() over (partition by user_id order by count(*) desc, city) as place from b join c using (item_id) group by 1, 2)
select u.user_id, coalesce(views, 0) as views, coalesce(postings_viewed, 0) as postings_viewed, coalesce(postings_rated, 0) as postings_rated, mean_rating,
       (select count(distinct followee_id) from follows f where f.follower_id = u.user_id and f.followee_id <> u.user_id) as following,
       (select count(distinct follower_id) from follows f where f.followee_id = u.user_id and f.follower_id <> u.user_id) as followers,
       last_active, city as top_city
from users u left join seen using (user_id) left join rated using (user_id) left join active using (user_id)
left join cities on cities.user_id = u.user_id and place = 1
"""

ITEM_COOCCURRENCE_SQL = CLEAN_RATINGS_SQL + r"""
select l.item_id as item_i, r.item_id as item_j, count(*) as n
from p l join p r on l.user_id = r.user_id group by 1, 2
"""

COOCCURRENCE_SCORES_SQL = CLEAN_RATINGS_SQL + r"""
, cooc as (select l.item_id as i, r.item_id as j, count(*) as n from p l join p r on l.user_id = r.user_id group by 1, 2)
select p.user_id, cooc.j as item_id, sum(p.rating * cooc.n) as score
from p join cooc on p.item_id = cooc.i group by 1, 2
"""

EXPIRED_POSTINGS_SQL = r"""
select distinct item_id from postings
where regexp_full_match(posted, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  and try_strptime(posted, '%Y-%m-%d') < timestamp '2013-01-01'
"""

CATALOG_SQL = r"""
select item_id, posted, updated_at, title, company, city, salary from (
  select *, row_number() over (partition by item_id order by updated_at desc) as rn from postings) where rn = 1
"""

_PAIRS_SQL = CLEAN_RATINGS_SQL + r"""
, pairs as (
  select l.{entity} as a, r.{entity} as b, l.rating as x, r.rating as y
  from p l join p r on l.{key} = r.{key} where l.{entity} < r.{entity}
), sizes as (select {entity} as e, count(*) as n from p group by 1
), stats as (
  select a, b, count(*) as k, avg(x) as mx, avg(y) as my, sum(x * y) as sxy, sum(x * x) as sxx, sum(y * y) as syy,
         sum((x - y) * (x - y)) as sdd from pairs group by a, b
), centred as (
  select s.a, s.b, s.k, sum((x - mx) * (y - my)) as cxy, sum((x - mx) * (x - mx)) as cxx, sum((y - my) * (y - my)) as cyy
  from pairs join stats s using (a, b) group by s.a, s.b, s.k
), ranked as (
  select a, b,
         (rank() over (partition by a, b order by x) + rank() over (partition by a, b order by x)
          + count(*) over (partition by a, b, x) - 1) / 2.0 as x,
         (rank() over (partition by a, b order by y) + rank() over (partition by a, b order by y)
          + count(*) over (partition by a, b, y) - 1) / 2.0 as y
  from pairs
), rstats as (select a, b, avg(x) as mx, avg(y) as my from ranked group by a, b
), rcentred as (
  select a, b, count(*) as k, sum((x - mx) * (y - my)) as cxy, sum((x - mx) * (x - mx)) as cxx,
         sum((y - my) * (y - my)) as cyy from ranked join rstats using (a, b) group by a, b
), total as (select count(distinct {key}) as t from p
), sized as (
  select s.*, sa.n as na, sb.n as nb, total.t from stats s join sizes sa on sa.e = s.a join sizes sb on sb.e = s.b, total
)
"""

_SIMILARITY_SELECT = {
    "pearson": "select a, b, k, cxy / sqrt(cxx * cyy) from centred where cxx > 1e-9 and cyy > 1e-9",
    "spearman": "select a, b, k, cxy / sqrt(cxx * cyy) from rcentred where cxx > 1e-9 and cyy > 1e-9",
    "euclidean": "select a, b, k, 1.0 / (1.0 + sqrt(sdd / k)) from stats",
    "cosine": "select a, b, k, sxy / sqrt(sxx * syy) from stats where sxx * syy > 0",
    "tanimoto": "select a, b, k, k / (na + nb - k) from sized",
    "cityblock": "select a, b, k, 1.0 / (1.0 + na + nb - 2 * k) from sized",
    "loglikelihood": r"""
      select a, b, k, 1.0 - 1.0 / (1.0 + g2) from (select a, b, k, greatest(0.0, 2.0 * (
        (case when k > 0 then k * ln(k * t / (na * nb)) else 0 end)
      + (case when na - k > 0 then (na - k) * ln((na - k) * t / (na * (t - nb))) else 0 end)
      + (case when nb - k > 0 then (nb - k) * ln((nb - k) * t / ((t - na) * nb)) else 0 end)
      + (case when t - na - nb + k > 0 then (t - na - nb + k) * ln((t - na - nb + k) * t / ((t - na) * (t - nb))) else 0 end))) as g2
      from (select a, b, k::double as k, na::double as na, nb::double as nb, t::double as t from sized))""",
}


def _similarity_sql(axis: str, method: str) -> str:
    entity, key = ("item_id", "user_id") if axis == "item" else ("user_id", "item_id")
    body = _PAIRS_SQL.format(entity=entity, key=key)
    return (body + f"select a as {axis}_a, b as {axis}_b, k as overlap, sim as similarity from ("
            + _SIMILARITY_SELECT[method].replace(" from ", " as sim from ", 1) + ")")


ITEM_SIMILARITY_PEARSON_SQL = _similarity_sql("item", "pearson")
ITEM_SIMILARITY_EUCLIDEAN_SQL = _similarity_sql("item", "euclidean")
ITEM_SIMILARITY_COSINE_SQL = _similarity_sql("item", "cosine")
ITEM_SIMILARITY_TANIMOTO_SQL = _similarity_sql("item", "tanimoto")
ITEM_SIMILARITY_LOGLIKELIHOOD_SQL = _similarity_sql("item", "loglikelihood")
ITEM_SIMILARITY_SPEARMAN_SQL = _similarity_sql("item", "spearman")
ITEM_SIMILARITY_CITYBLOCK_SQL = _similarity_sql("item", "cityblock")
USER_SIMILARITY_PEARSON_SQL = _similarity_sql("user", "pearson")
USER_SIMILARITY_EUCLIDEAN_SQL = _similarity_sql("user", "euclidean")
USER_SIMILARITY_COSINE_SQL = _similarity_sql("user", "cosine")
USER_SIMILARITY_TANIMOTO_SQL = _similarity_sql("user", "tanimoto")
USER_SIMILARITY_LOGLIKELIHOOD_SQL = _similarity_sql("user", "loglikelihood")
USER_SIMILARITY_SPEARMAN_SQL = _similarity_sql("user", "spearman")
USER_SIMILARITY_CITYBLOCK_SQL = _similarity_sql("user", "cityblock")

THRESHOLD_NEIGHBOURS_SQL = _PAIRS_SQL.format(entity="user_id", key="item_id") + r"""
, e as (select a, b, 1.0 / (1.0 + sqrt(sdd / k)) as s from stats)
select a as user_id, b as neighbour_id, s as similarity from e where s >= 0.8
union all select b, a, s from e where s >= 0.8
"""

SLOPE_ONE_SQL = CLEAN_RATINGS_SQL + r"""
, d as (select l.item_id as j, r.item_id as i, count(*) as n, avg(l.rating - r.rating) as dev
        from p l join p r on l.user_id = r.user_id and l.item_id <> r.item_id group by 1, 2)
select p.user_id, d.j as item_id, sum(d.n * (p.rating + d.dev)) / sum(d.n) as score
from p join d on p.item_id = d.i
where not exists (select 1 from p q where q.user_id = p.user_id and q.item_id = d.j)
group by 1, 2
"""

USERS_ALSO_VIEWED_SQL = CLEAN_RATINGS_SQL + r"""
select item_id, rank, other_item_id, users from (
  select l.item_id, r.item_id as other_item_id, count(*) as users,
         row_number() over (partition by l.item_id order by count(*) desc, r.item_id) as rank
  from b l join b r on l.user_id = r.user_id and l.item_id <> r.item_id group by 1, 2) where rank <= 10
"""

COOCCURRENCE_TOP3_SQL = CLEAN_RATINGS_SQL + r"""
, cooc as (select l.item_id as i, r.item_id as j, count(*) as n from p l join p r on l.user_id = r.user_id group by 1, 2)
, s as (select p.user_id, cooc.j as item_id, sum(p.rating * cooc.n) as score from p join cooc on p.item_id = cooc.i group by 1, 2)
select user_id, rank, item_id, score from (
  select *, row_number() over (partition by user_id order by score desc, item_id) as rank from s
  where not exists (select 1 from p where p.user_id = s.user_id and p.item_id = s.item_id)) where rank <= 3
"""

# City-block neighbours by brute force over all user pairs (the library avoids this product).
_CITYBLOCK_NEIGHBOURS_SQL = CLEAN_RATINGS_SQL + r"""
, sz as (select user_id, count(*) as n from b group by 1)
, ov as (select l.user_id as u, r.user_id as v, count(*) as k from b l join b r on l.item_id = r.item_id group by 1, 2)
, allp as (select x.user_id as u, y.user_id as v, 1.0 / (1.0 + x.n + y.n - 2 * coalesce(ov.k, 0)) as s
           from sz x join sz y on x.user_id <> y.user_id left join ov on ov.u = x.user_id and ov.v = y.user_id)
, nb as (select u, v, s, row_number() over (partition by u order by printf('%.11e', s)::double desc, v) as rank from allp)
"""

NEAREST_NEIGHBOURS_SQL = _CITYBLOCK_NEIGHBOURS_SQL + (
    "select u as user_id, rank, v as neighbour_id, s as similarity from nb where rank <= 2")

USER_BOOLEAN_SCORES_SQL = _CITYBLOCK_NEIGHBOURS_SQL + r"""
select nb.u as user_id, b.item_id, sum(nb.s) as score from nb join b on b.user_id = nb.v
where nb.rank <= 2 and not exists (select 1 from b q where q.user_id = nb.u and q.item_id = b.item_id)
group by 1, 2
"""

_ITEM_LOGLIKELIHOOD_SQL = _PAIRS_SQL.format(entity="item_id", key="user_id").replace("from p l join p r", "from b l join b r").replace(
    "from p group by 1\n), stats", "from b group by 1\n), stats").replace("count(distinct user_id) as t from p", "count(distinct user_id) as t from b") + r"""
, ll as (""" + _SIMILARITY_SELECT["loglikelihood"].replace(" from ", " as s, g2 from ", 1) + r""")
, llb as (select a, b, s, g2 from ll union all select b, a, s, g2 from ll)
"""

ITEM_BOOLEAN_SCORES_SQL = _ITEM_LOGLIKELIHOOD_SQL + r"""
select bb.user_id, llb.b as item_id, sum(llb.s) as score from b bb join llb on llb.a = bb.item_id
where not exists (select 1 from b q where q.user_id = bb.user_id and q.item_id = llb.b)
group by 1, 2
"""

SIMILAR_POSTINGS_SQL = _ITEM_LOGLIKELIHOOD_SQL + r"""
select item_id, rank, other_item_id, similarity from (
  select a as item_id, b as other_item_id, s as similarity,
         row_number() over (partition by a order by printf('%.11e', g2)::double desc, b) as rank from llb) where rank <= 5
"""

def _job_lists_sql(blocked: bool) -> str:
    block = ("and item_id not in (select item_id from postings where regexp_full_match(posted, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
             "and try_strptime(posted, '%Y-%m-%d') < timestamp '2013-01-01')") if blocked else ""
    user_scores = (r"""
, us as (select nb.u as user_id, b.item_id, sum(nb.s) as score from nb join b on b.user_id = nb.v
         where nb.rank <= 2 and not exists (select 1 from b q where q.user_id = nb.u and q.item_id = b.item_id) group by 1, 2)""")
    ll_tail = _ITEM_LOGLIKELIHOOD_SQL[len(CLEAN_RATINGS_SQL):]
    nb_tail = _CITYBLOCK_NEIGHBOURS_SQL[len(CLEAN_RATINGS_SQL):]
    return (CLEAN_RATINGS_SQL + nb_tail + ll_tail + user_scores + r"""
, isc as (select bb.user_id, llb.b as item_id, sum(llb.s) as score from b bb join llb on llb.a = bb.item_id
          where not exists (select 1 from b q where q.user_id = bb.user_id and q.item_id = llb.b) group by 1, 2)
, allsc as (select user_id, 'userCityBlock' as model, item_id, score from us
            union all select user_id, 'itemLoglikelihood', item_id, score from isc)
select user_id, model, rank, item_id, score from (
  select *, row_number() over (partition by user_id, model order by printf('%.11e', score)::double desc, item_id) as rank
  from allsc where true """ + block + r""") where rank <= 3
""")


JOB_RECOMMENDATIONS_SQL = _job_lists_sql(False)
FRESH_JOB_RECOMMENDATIONS_SQL = _job_lists_sql(True)

RECOMMENDATION_BACKTEST_SQL = "with lists as (" + JOB_RECOMMENDATIONS_SQL.replace(
    "from job_views where item_id is not null", "from job_views where item_id is not null and viewed_at < timestamp '2013-01-13'") + r"""
), seen as (select distinct user_id, item_id from job_views where item_id is not null and viewed_at < timestamp '2013-01-13')
, later as (select distinct user_id, item_id from job_views v where item_id is not null and viewed_at >= timestamp '2013-01-13'
            and user_id in (select user_id from seen) and not exists (select 1 from seen s where s.user_id = v.user_id and s.item_id = v.item_id))
, counts as (
  select model, (select count(distinct user_id) from later) as users,
         (select count(*) from lists l where l.model = m.model and l.user_id in (select user_id from later)) as recommended,
         (select count(*) from later) as later_postings,
         (select count(*) from lists l join later using (user_id, item_id) where l.model = m.model) as hits
  from (values ('userCityBlock'), ('itemLoglikelihood')) m(model))
select *, hits / nullif(recommended, 0) as precision, hits / nullif(later_postings, 0) as recall from counts
"""

_EUCLIDEAN_USER_NEIGHBOURS_SQL = _PAIRS_SQL.format(entity="user_id", key="item_id") + r"""
, e as (select a, b, 1.0 / (1.0 + sqrt(sdd / k)) as s from stats)
, eb as (select a as u, b as v, s from e union all select b, a, s from e)
, nb as (select u, v, s, row_number() over (partition by u order by printf('%.11e', s)::double desc, v) as rank from eb)
, rng as (select min(rating) as lo, max(rating) as hi from p)
"""

USER_BASED_PREDICTIONS_SQL = _EUCLIDEAN_USER_NEIGHBOURS_SQL + r"""
select user_id, item_id, least(greatest(sr / s, lo), hi) as score from (
  select nb.u as user_id, p.item_id, sum(nb.s * p.rating) as sr, sum(nb.s) as s, count(*) as c
  from nb join p on p.user_id = nb.v
  where nb.rank <= 2 and not exists (select 1 from p q where q.user_id = nb.u and q.item_id = p.item_id)
  group by 1, 2) , rng where c >= 2
"""

ITEM_BASED_PREDICTIONS_SQL = _PAIRS_SQL.format(entity="item_id", key="user_id") + r"""
, e as (select a, b, 1.0 / (1.0 + sqrt(sdd / k)) as s from stats)
, eb as (select a as i, b as j, s from e union all select b, a, s from e)
, rng as (select min(rating) as lo, max(rating) as hi from p)
select user_id, item_id, least(greatest(sr / s, lo), hi) as score from (
  select p.user_id, eb.j as item_id, sum(eb.s * p.rating) as sr, sum(eb.s) as s, count(*) as c
  from p join eb on eb.i = p.item_id
  where not exists (select 1 from p q where q.user_id = p.user_id and q.item_id = eb.j)
  group by 1, 2), rng where c >= 2
"""


def run_catalog_upsert(spark: SparkSession, root: str, catalog: str) -> DataFrame:
    """Merge the ``postings`` table into the catalog folder ``catalog``."""
    return C.merge_catalog(read_table(spark, root, "postings"), catalog)
