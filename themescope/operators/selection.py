"""Selecting a tenant's comments: join, filter, recency ranking and top-n.

The source query joins comment texts to their fact rows, keeps one tenant's
rows with text, and keeps the newest ``n`` by posting date (ties by key).
Every step here is distributed: top-n is a per-task bounded heap followed by a
merge, per-tenant top-n is pre-reduced on salted sub-groups so one large
tenant never lands in one task, and the full ranking numbers range-sorted
partitions in parallel.
"""

from __future__ import annotations

import datetime as dt
import numbers

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from themescope.schema import KEY, TEXT

DEFAULT_N = 10_000

# Sub-groups a tenant is split into before its top-n is merged.
TOPN_SALT = 64


def require_tenant(tenant) -> int:
    """A tenant id must be a positive integer; anything else is rejected."""
    if isinstance(tenant, bool) or not isinstance(tenant, numbers.Integral):
        raise ValueError(f"tenant id must be a positive integer, got {tenant!r}")
    if tenant <= 0:
        raise ValueError(f"tenant id must be positive, got {tenant!r}")
    return int(tenant)


def join_comments_facts(comments: DataFrame, facts: DataFrame) -> DataFrame:
    """Inner equi-join on the byte-equal comment key; repeated rows multiply."""
    return comments.join(facts, KEY, "inner")


def recency_order() -> list[F.Column]:
    """Newest first with NULL dates first, then key ascending (code point order)."""
    return [F.desc_nulls_first("posted_date"), F.asc(KEY)]


def project_posted_date(joined: DataFrame) -> DataFrame:
    """Key, date part of the posting time, and text."""
    return joined.select(KEY, F.to_date(F.col("posted_date")).alias("posted_date"), TEXT)


def filter_tenant_comments(comments: DataFrame, facts: DataFrame, tenant) -> DataFrame:
    """One tenant's joined rows with non-NULL text (empty text stays)."""
    t = require_tenant(tenant)
    f = facts.where(F.col("up_id") == F.lit(t))
    c = comments.where(F.col(TEXT).isNotNull())
    return project_posted_date(join_comments_facts(c, f))


def latest_n(rows: DataFrame, n: int | None = DEFAULT_N) -> DataFrame:
    """The ``n`` newest rows (``None`` keeps all).  Plans as a distributed
    take-ordered: each task keeps at most ``n`` rows before the merge."""
    if n is None:
        return rows
    return rows.orderBy(*recency_order()).limit(int(n))


def latest_comments(comments: DataFrame, facts: DataFrame, tenant, n: int | None = DEFAULT_N) -> DataFrame:
    """A tenant's ``n`` newest rows (``None`` keeps all).

    The oldest row to keep is found on keys and dates alone. Only facts up to it are
    joined with the texts, so the final sort holds ``n`` texts and those that tie with
    the last.
    """
    if n is None:
        return filter_tenant_comments(comments, facts, tenant)
    day = F.to_date("posted_date")
    age = F.struct(day.isNotNull(), F.coalesce(-F.unix_date(day), F.lit(0)), F.col(KEY))
    own = facts.where(F.col("up_id") == F.lit(require_tenant(tenant)))
    keys = comments.where(F.col(TEXT).isNotNull()).select(KEY)
    newest = latest_n(join_comments_facts(keys, own).select(KEY, day.alias("posted_date")), n)
    return latest_n(filter_tenant_comments(comments, own.where(age <= newest.agg(F.max(age)).scalar()), tenant), n)


def _top_n_per_group(rows: DataFrame, group: str, n: int, salt: int = TOPN_SALT) -> DataFrame:
    """Top ``n`` rows per ``group`` by recency, in two rounds.

    Round one ranks within ``(group, salt)`` sub-groups and keeps ``n`` of
    each, so a hot group is spread over ``salt`` tasks; round two ranks the
    survivors (at most ``salt * n`` per group).
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(KEY, "posted_date"), F.lit(salt)))
    w1 = Window.partitionBy(group, "_salt").orderBy(*recency_order())
    pre = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= n).drop("_r", "_salt")
    w2 = Window.partitionBy(group).orderBy(*recency_order())
    return pre.withColumn("_r", F.row_number().over(w2)).where(F.col("_r") <= n).drop("_r")


def latest_comments_all_tenants(comments: DataFrame, facts: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """The newest-``n`` selection of every tenant (positive ``up_id``) at once."""
    f = facts.where(F.col("up_id") > 0)
    c = comments.where(F.col(TEXT).isNotNull())
    joined = join_comments_facts(c, f).select(
        "up_id", KEY, F.to_date(F.col("posted_date")).alias("posted_date"), TEXT
    )
    return _top_n_per_group(joined, "up_id", int(n))


def global_row_number(rows: DataFrame, order: list[F.Column], name: str = "rn") -> DataFrame:
    """Number rows 1, 2, ... in ``order`` without funnelling them into one task.

    Rows are range-partitioned and sorted within partitions; each row's
    position inside its partition comes from its generated id, and the
    partition's offset from a prefix sum over per-partition counts (one row
    per partition).  The sorted table is materialised first so ids and
    counts come from the same data.
    """
    from themescope.session import cut_lineage

    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    tagged = cut_lineage(
        ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", "_off")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + local + 1).cast("long"))
        .drop("_pid", "_mid", "_off")
    )


def rank_by_recency(comments: DataFrame, facts: DataFrame, tenant) -> DataFrame:
    """A tenant's rows numbered newest first (``rn``), as the source query's window."""
    rows = filter_tenant_comments(comments, facts, tenant)
    return global_row_number(rows, recency_order(), "rn")


def tenant_comments_on_date(comments: DataFrame, facts: DataFrame, tenant, run_date: dt.date, n: int = DEFAULT_N) -> DataFrame:
    """A tenant's rows posted on ``run_date``, first ``n`` by key.

    Tenant and date are bound as typed literals, never spliced into SQL text.
    """
    t = require_tenant(tenant)
    if not isinstance(run_date, dt.date):
        raise ValueError(f"run_date must be a date, got {run_date!r}")
    f = facts.where((F.col("up_id") == F.lit(t)) & (F.to_date(F.col("posted_date")) == F.lit(run_date)))
    c = comments.where(F.col(TEXT).isNotNull())
    rows = project_posted_date(join_comments_facts(c, f))
    return rows.orderBy(F.asc(KEY)).limit(int(n))


def exclude_processed(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Drop rows whose key any earlier run already scored (left anti-join)."""
    done = ledger.select(KEY).distinct()
    return rows.join(done, KEY, "left_anti")


def source_orphans(comments: DataFrame, facts: DataFrame) -> DataFrame:
    """Keys on only one side of the comment-to-fact join, with their row counts."""
    fk = facts.groupBy(KEY).agg(F.count(F.lit(1)).alias("_nf"))
    ck = comments.groupBy(KEY).agg(F.count(F.lit(1)).alias("_nc"))
    both = fk.join(ck, KEY, "full_outer")
    return both.where(F.col("_nf").isNull() | F.col("_nc").isNull()).select(
        F.when(F.col("_nc").isNull(), F.lit("fact_only")).otherwise(F.lit("comment_only")).alias("side"),
        KEY,
        F.coalesce(F.col("_nf"), F.col("_nc")).cast("long").alias("n_rows"),
    )


def repeated_comment_keys(comments: DataFrame, facts: DataFrame) -> DataFrame:
    """Keys reaching scoring more than once through repeated comment or fact rows."""
    fk = facts.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.countDistinct(F.to_date(F.col("posted_date"))).alias("dates"),
        F.countDistinct(F.col("up_id")).alias("tenants"),
    )
    ck = comments.groupBy(KEY).agg(F.count(F.lit(1)).alias("comment_rows"))
    both = ck.join(fk, KEY, "inner").withColumn("joined_rows", F.col("comment_rows") * F.col("fact_rows"))
    return both.where(F.col("joined_rows") > 1).select(
        KEY,
        F.col("comment_rows").cast("long"),
        F.col("fact_rows").cast("long"),
        F.col("joined_rows").cast("long"),
        F.col("dates").cast("long"),
        F.col("tenants").cast("long"),
    )


# The default source query: a tenant's comments with text, newest first, at
# most :n rows.  :up_id and :run_date are bound by Spark as typed parameters.
SOURCE_QUERY = """
SELECT c.comment_unique_key, CAST(f.posted_date AS DATE) AS posted_date, c.cleaned_comment
FROM cleaned_comments c JOIN comment_facts f ON c.comment_unique_key = f.comment_unique_key
WHERE f.up_id = :up_id AND c.cleaned_comment IS NOT NULL
  AND (:run_date IS NULL OR CAST(f.posted_date AS DATE) = :run_date)
ORDER BY posted_date DESC NULLS FIRST, c.comment_unique_key
LIMIT :n
"""


def run_source_query(
    spark,
    tables: dict[str, DataFrame],
    tenant,
    run_date: dt.date | None = None,
    n: int = DEFAULT_N,
    query: str = SOURCE_QUERY,
) -> DataFrame:
    """Run a replaceable source query with the tenant, run date and row cap
    bound as named parameters (never spliced into the text).

    ``tables`` maps the view names the query uses to DataFrames.
    """
    t = require_tenant(tenant)
    if run_date is not None and not isinstance(run_date, dt.date):
        raise ValueError(f"run_date must be a date, got {run_date!r}")
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    args = {"up_id": t, "run_date": run_date, "n": int(n)}
    used = {k: v for k, v in args.items() if f":{k}" in query}
    return spark.sql(query, args=used)
