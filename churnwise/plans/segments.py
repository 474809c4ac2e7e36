"""Segmentation jobs: ranks, RFM scores and segments, clustering and their profiles."""

from __future__ import annotations

import threading
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import SNAPSHOT_DATE
from churnwise.operators import clustering as cl
from churnwise.operators import rfm
from churnwise.operators.dbscan import dbscan as run_dbscan
from churnwise.operators.features import LISTENING_COLUMNS, WINDOW_COLUMNS
from churnwise.operators.ordering import global_rank
from churnwise.operators.reports import order_profile, segment_churn
from churnwise.session import materialize
from churnwise.plans.features import with_master_sql
from churnwise.plans.inputs import gold, payment_master

MONTH_BEFORE = date(2017, 1, 31)


def global_user_rank(spark: SparkSession, data_dir: str, column: str = "total_payment") -> DataFrame:
    """Every spine user ranked by ``column`` ascending (NULLs last), ties broken by key."""
    table = gold if column in (*LISTENING_COLUMNS, *WINDOW_COLUMNS) else payment_master
    values = table(spark, data_dir).select("msno", F.col(column).cast("double").alias("value"))
    return global_rank(values, [F.asc_nulls_last("value"), F.asc("msno")]).select("msno", "value", "rank")


def rfm_table(spark: SparkSession, data_dir: str, cutoff: date = SNAPSHOT_DATE) -> DataFrame:
    """RFM scores and segment per spine user, with the metrics the profiles average."""
    return rfm.rfm_segments(rfm.rfm_scores(payment_master(spark, data_dir, cutoff)))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores and the RFM vector per spine user."""
    return rfm.rfm_scores(payment_master(spark, data_dir)).select("msno", "r_score", "f_score", "m_score", "rfm_vector")


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named RFM segment per spine user."""
    return rfm_table(spark, data_dir).select("msno", "rfm_vector", "rfm_segment")


def rfm_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per RFM segment: size, churn rate and mean recency, transactions and payment."""
    return rfm.rfm_profile(rfm_table(spark, data_dir))


def rfm_size_vs_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment size against churn rate for every RFM segment."""
    return rfm.rfm_size_vs_churn(rfm_table(spark, data_dir))


def segment_members(spark: SparkSession, data_dir: str, segment: str = "Champions", n: int = 50) -> DataFrame:
    """Size of one RFM segment and its first ``n`` users by key."""
    return rfm.segment_members(rfm_table(spark, data_dir), segment, n)


def rfm_migration(spark: SparkSession, data_dir: str, since: date = MONTH_BEFORE) -> DataFrame:
    """How users moved between RFM segments since a month before the snapshot, and how many of them churned."""
    return rfm.segment_migration(rfm_table(spark, data_dir, since), rfm_table(spark, data_dir))


GLOBAL_USER_RANK_SQL = with_master_sql(
    "SELECT msno, CAST(total_payment AS DOUBLE) AS value, "
    "row_number() OVER (ORDER BY total_payment ASC NULLS LAST, msno) AS rank FROM master"
)
_RFM_SQL = """, act AS (SELECT * FROM master WHERE total_transactions > 0),
     n AS (SELECT count(*) AS n FROM act),
     rk AS (SELECT msno,
                   row_number() OVER (ORDER BY CAST(days_since_last_transaction AS DOUBLE), msno) AS rr,
                   row_number() OVER (ORDER BY CAST(total_transactions AS DOUBLE), msno) AS fr,
                   row_number() OVER (ORDER BY total_payment, msno) AS mr FROM act),
     bins AS (SELECT msno,
                     CASE WHEN n = 1 THEN 3 ELSE greatest(1, floor((5 * (rr - 1) + n - 2) / (n - 1))) END AS rb,
                     CASE WHEN n = 1 THEN 3 ELSE greatest(1, floor((5 * (fr - 1) + n - 2) / (n - 1))) END AS fb,
                     CASE WHEN n = 1 THEN 3 ELSE greatest(1, floor((5 * (mr - 1) + n - 2) / (n - 1))) END AS mb
              FROM rk, n),
     scores AS (SELECT m.msno, m.is_churn, m.days_since_last_transaction, m.total_transactions, m.total_payment,
                       CAST(coalesce(6 - b.rb, 0) AS INTEGER) AS r_score, CAST(coalesce(b.fb, 0) AS INTEGER) AS f_score,
                       CAST(coalesce(b.mb, 0) AS INTEGER) AS m_score
                FROM master m LEFT JOIN bins b USING (msno)),
     seg AS (SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_vector,
                    CASE WHEN r_score = 5 AND f_score IN (4, 5) AND m_score IN (4, 5) THEN 'Champions'
                         WHEN r_score = 5 AND f_score IN (3, 4, 5) THEN 'Loyal / Engaged'
                         WHEN r_score = 4 AND f_score IN (4, 5) THEN 'Loyal / Engaged'
                         WHEN r_score IN (4, 5) AND f_score IN (1, 2, 3) THEN 'Promising'
                         WHEN r_score = 3 AND f_score IN (4, 5) THEN 'Potential Loyalists'
                         WHEN r_score = 3 AND f_score IN (1, 2, 3) THEN 'Needs Attention'
                         WHEN r_score IN (1, 2) AND f_score IN (4, 5) AND m_score IN (4, 5) THEN 'High-Value Churn Risk'
                         WHEN r_score IN (1, 2) AND f_score IN (4, 5) AND m_score IN (1, 2, 3) THEN 'Discount Sensitive'
                         WHEN r_score IN (1, 2) AND f_score IN (1, 2, 3) AND m_score IN (4, 5) THEN 'High-Value Sleepers'
                         WHEN r_score IN (1, 2) AND f_score IN (1, 2, 3) AND m_score IN (1, 2, 3) THEN 'Lost / Hibernating'
                         WHEN r_score = 0 AND f_score = 0 AND m_score = 0 THEN 'No History'
                         ELSE 'Others' END AS rfm_segment
             FROM scores)"""
RFM_SCORES_SQL = with_master_sql(_RFM_SQL + "\nSELECT msno, r_score, f_score, m_score, rfm_vector FROM seg")
RFM_SEGMENTS_SQL = with_master_sql(_RFM_SQL + "\nSELECT msno, rfm_vector, rfm_segment FROM seg")
RFM_PROFILE_SQL = with_master_sql(
    _RFM_SQL
    + """
SELECT rfm_segment, count(*) AS user_count,
       avg(CASE WHEN is_churn IN (0, 1) THEN CAST(is_churn AS DOUBLE) END) AS churn_rate,
       avg(days_since_last_transaction) AS avg_recency_days, avg(total_transactions) AS avg_transactions,
       avg(total_payment) AS avg_payment
FROM seg GROUP BY rfm_segment ORDER BY churn_rate DESC NULLS LAST, user_count DESC, rfm_segment"""
)
RFM_SIZE_VS_CHURN_SQL = with_master_sql(
    _RFM_SQL
    + """
SELECT rfm_segment, count(*) AS user_count,
       avg(CASE WHEN is_churn IN (0, 1) THEN CAST(is_churn AS DOUBLE) END) AS churn_rate,
       count(*) / sum(count(*)) OVER () AS size_share
FROM seg GROUP BY rfm_segment"""
)
RFM_MIGRATION_SQL = f"""
WITH earlier AS ({RFM_SEGMENTS_SQL.replace("20170228", "20170131").replace("2017-02-28", "2017-01-31")}),
later AS ({with_master_sql(_RFM_SQL + " SELECT msno, is_churn, rfm_segment FROM seg")})
SELECT e.rfm_segment AS from_segment, l.rfm_segment AS to_segment, count(*) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY e.rfm_segment) AS share,
       avg(CASE WHEN is_churn IN (0, 1) THEN is_churn END) AS churn_rate
FROM earlier e JOIN later l USING (msno) GROUP BY e.rfm_segment, l.rfm_segment"""
SEGMENT_MEMBERS_SQL = with_master_sql(
    _RFM_SQL
    + """
SELECT msno, is_churn, count(*) OVER () AS segment_size FROM seg WHERE rfm_segment = 'Champions'
ORDER BY msno LIMIT 50"""
)


# Clustering


_FITTED: dict[tuple, object] = {}
_FITTED_LOCK = threading.RLock()


def _fitted(spark: SparkSession, data_dir: str, what: str, fit):
    """A fitted artefact (projection, centroids, labels) computed once per application and data folder.

    The fits are deterministic for given tables, so every job of the same
    application reuses them instead of refitting.
    """
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), what)
    with _FITTED_LOCK:
        if key not in _FITTED:
            _FITTED[key] = fit()
        return _FITTED[key]


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scored behaviour features per spine user, written to the checkpoint folder for reuse."""
    return _fitted(
        spark, data_dir, "standardized",
        lambda: materialize(cl.standardize(gold(spark, data_dir), keep=("msno", "is_churn"))),
    )


def cluster_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised behaviour features per (spine user, feature)."""
    return cl.feature_matrix_long(standardized_features(spark, data_dir))


def _pca(spark: SparkSession, data_dir: str):
    return _fitted(spark, data_dir, "pca", lambda: cl.fit_pca(standardized_features(spark, data_dir)))


def _plane(spark: SparkSession, data_dir: str) -> DataFrame:
    def build():
        components, _ = _pca(spark, data_dir)
        z = standardized_features(spark, data_dir)
        cols = [cl._dot(v, cl.CLUSTER_FEATURES).alias(f"PCA_{j + 1}") for j, v in enumerate(components)]
        return materialize(z.select("msno", *cols))

    return _fitted(spark, data_dir, "plane", build)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each spine user on the first two principal components, with the variance they explain."""
    _, explained = _pca(spark, data_dir)
    return _plane(spark, data_dir).select("msno", "PCA_1", "PCA_2", F.lit(explained).alias("explained_variance"))


def _centroids(spark: SparkSession, data_dir: str):
    return _fitted(spark, data_dir, "kmeans", lambda: cl.fit_kmeans(standardized_features(spark, data_dir)))


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five k-means behaviour clusters (best of twenty seeded starts) per spine user."""
    return cl.kmeans_assign(standardized_features(spark, data_dir), _centroids(spark, data_dir))


def _profile_kmeans(assigned: DataFrame, m: DataFrame) -> DataFrame:
    joined = assigned.join(
        m.select("msno", "is_churn", "days_since_last_transaction", "total_payment", "total_secs_played"), "msno"
    )
    churn = segment_churn(joined, "kmeans_cluster")
    means = joined.groupBy("kmeans_cluster").agg(
        F.avg("days_since_last_transaction").alias("avg_recency_days"),
        F.avg("total_payment").alias("avg_total_payment"),
        F.avg("total_secs_played").alias("avg_total_secs"),
    )
    return order_profile(churn.join(means, "kmeans_cluster"), "kmeans_cluster").select(
        "kmeans_cluster", "user_count", "churn_rate", "avg_recency_days", "avg_total_payment", "avg_total_secs"
    )


def kmeans_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per k-means cluster: size, churn rate, mean recency, payment and listening time."""
    return _profile_kmeans(kmeans_segments(spark, data_dir), gold(spark, data_dir))


def dbscan_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density clusters of all spine users on the principal-component plane (-1 is noise)."""
    return _fitted(spark, data_dir, "dbscan", lambda: materialize(run_dbscan(_plane(spark, data_dir))))


def _profile_dbscan(assigned: DataFrame, m: DataFrame) -> DataFrame:
    joined = assigned.join(m.select("msno", "is_churn", "days_since_last_transaction", "total_payment"), "msno")
    churn = segment_churn(joined, "dbscan_cluster")
    means = joined.groupBy("dbscan_cluster").agg(
        F.avg("days_since_last_transaction").alias("avg_recency_days"),
        F.avg("total_payment").alias("avg_total_payment"),
    )
    return order_profile(churn.join(means, "dbscan_cluster"), "dbscan_cluster").select(
        "dbscan_cluster", "user_count", "churn_rate", "avg_recency_days", "avg_total_payment"
    )


def dbscan_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per density cluster, noise included: size, churn rate, mean recency and payment."""
    return _profile_dbscan(dbscan_clusters(spark, data_dir), gold(spark, data_dir))


def _summary(spark: SparkSession, analysis: DataFrame, dbscan_labels: DataFrame, explained: float) -> DataFrame:
    features = F.array(*[F.lit(f) for f in cl.CLUSTER_FEATURES])
    main = analysis.agg(
        F.count(F.lit(1)).alias("users"),
        F.avg(F.when(F.col("is_churn").isin(0, 1), F.col("is_churn").cast("double"))).alias("churn_rate"),
        F.count_distinct("rfm_segment").alias("rfm_segments"),
        F.count_distinct("kmeans_cluster").alias("kmeans_clusters"),
    )
    noise = dbscan_labels.agg(
        F.count(F.lit(1)).alias("dbscan_points"), F.count_if(F.col("dbscan_cluster") == -1).alias("dbscan_noise")
    )
    return main.select(
        "users", "churn_rate", "rfm_segments", "kmeans_clusters", features.alias("features"),
        F.lit(explained).alias("explained_variance"),
        noise.select("dbscan_points").scalar().alias("dbscan_points"),
        noise.select("dbscan_noise").scalar().alias("dbscan_noise"),
    )


def _analysis_parts(spark: SparkSession, data_dir: str):
    m = gold(spark, data_dir)
    _, explained = _pca(spark, data_dir)
    plane = _plane(spark, data_dir)
    assigned = kmeans_segments(spark, data_dir)
    labels = dbscan_clusters(spark, data_dir)
    scores = rfm.rfm_segments(rfm.rfm_scores(m)).select("msno", "rfm_vector", "rfm_segment")
    return m, plane, assigned, labels, scores, explained


def analysis_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the segmentation run."""
    m, plane, assigned, labels, scores, explained = _analysis_parts(spark, data_dir)
    analysis = m.select("msno", "is_churn").join(scores, "msno").join(assigned, "msno")
    return _summary(spark, analysis, labels, explained)


def segmentation_analysis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the analysis table, DBSCAN labels, three profiles and the summary.

    Returns one row per written table: ``table_name, path, rows``.
    """
    import posixpath

    from churnwise.operators.transformer import SubscriberFeatures
    from churnwise.session import output_root
    from churnwise.sources.tables import write_profile, write_summary, write_table

    root = out_dir or posixpath.join(output_root(spark), "analysis")
    m, plane, assigned, labels, scores, explained = _analysis_parts(spark, data_dir)
    enriched = SubscriberFeatures().fit(m).transform(m)
    analysis = (
        enriched.join(scores.withColumnRenamed("rfm_vector", "RFM_Vector").withColumnRenamed("rfm_segment", "RFM_Segment"), "msno", "left")
        .join(plane, "msno", "left")
        .join(assigned, "msno", "left")
    )
    outputs = {
        "analysis": analysis,
        "dbscan_labels": labels,
        "rfm_profile": rfm.rfm_profile(rfm.rfm_segments(rfm.rfm_scores(m))),
        "kmeans_profile": _profile_kmeans(assigned, m),
        "dbscan_profile": _profile_dbscan(labels, m),
    }
    written = []
    for name, df in outputs.items():
        path = posixpath.join(root, name)
        (write_profile if name.endswith("_profile") else write_table)(df, path)
        written.append((name, path))
    stored = spark.read.parquet(posixpath.join(root, "analysis")).withColumnRenamed("RFM_Segment", "rfm_segment")
    summary = _summary(spark, stored, spark.read.parquet(posixpath.join(root, "dbscan_labels")), explained)
    summary_path = posixpath.join(root, "summary")
    write_summary(summary, summary_path)
    written.append(("summary", summary_path))

    def stored_rows(name: str, path: str) -> int:
        if name == "summary":
            return spark.read.json(path).count()
        if name.endswith("_profile"):
            return spark.read.option("header", True).csv(path).count()
        return spark.read.parquet(path).count()

    counts = [(name, path, stored_rows(name, path)) for name, path in written]
    return spark.createDataFrame(counts, "table_name string, path string, rows bigint")


def _cluster_feature_sql() -> str:
    values = ", ".join(f"('{f}', {i}, CAST({f} AS DOUBLE))" for i, f in enumerate(cl.CLUSTER_FEATURES))
    return with_master_sql(
        f""", long AS (SELECT m.msno, v.feature, v.position, coalesce(v.x, 0.0) AS x
              FROM master m, LATERAL (VALUES {values}) AS v(feature, position, x)),
     st AS (SELECT feature, avg(x) AS mu, stddev_pop(x) AS sd FROM long GROUP BY feature)
SELECT msno, long.feature, CAST(position AS INTEGER) AS position,
       CASE WHEN sd > 0 THEN (x - mu) / sd ELSE 0.0 END AS z
FROM long JOIN st USING (feature)"""
    )


CLUSTER_FEATURE_MATRIX_SQL = _cluster_feature_sql()
"""DuckDB reference for :func:`cluster_feature_matrix`."""
