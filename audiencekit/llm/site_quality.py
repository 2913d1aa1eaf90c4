"""Document quality from its own text and from the site it comes from.

A logistic model gives each document's evidence.  Sites and their sections
have quality rates of their own, but most are seen too rarely to trust: an
empirical Bayes estimate shrinks each section towards its site and each site
towards all documents, by as much as the spread between them warrants.  The
rate of a document's section then replaces the overall rate in its odds.

Rates are sums and counts by group, which combine before the shuffle, so a
site with a third of all documents is no burden.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.llm.tables import table
from audiencekit.llm.text_features import surface_features
from audiencekit.operators.sizing import reliable_checkpoint

# Shrinking counts as this many documents at least and at most.
LEAST_WEIGHT, MOST_WEIGHT = 2.0, 10_000.0


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo in range(0, batch.num_rows, 500):
            rows = batch.slice(lo, 500)
            found = surface_features(rows.column(1))
            values = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), found.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(2), rows.column(3), values],
                                             ["doc_id", "site", "section", "features"])


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def text_quality(docs: DataFrame, labels: DataFrame, site: Column, section: Column, text_col: str = "text",
                 id_col: str = "doc_id") -> DataFrame:
    """(doc_id, site, section, p_text): quality probability from the text alone.

    ``labels`` holds (doc_id, quality) with 0 or 1.  Without labels of both
    kinds it is the share of good labels, or a half.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                        site.cast("string").alias("site"), section.cast("string").alias("section"))
    rows = reliable_checkpoint(texts.mapInArrow(_features, "doc_id bigint, site string, section string, features array<double>"))
    known = labels.where("quality IS NOT NULL").select("doc_id", F.col("quality").cast("double").alias("label"))
    known = reliable_checkpoint(rows.join(known, "doc_id").select("features", "label"))
    n, good = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < good < n:
        return rows.select("doc_id", "site", "section", F.lit(good / n if n else 0.5).alias("p_text"))
    known = known.withColumn("features", array_to_vector("features"))
    model = LogisticRegression(regParam=1e-3, maxIter=50).fit(known)
    odds = F.lit(float(model.intercept))
    for k, weight in enumerate(model.coefficients):
        odds = odds + F.lit(float(weight)) * F.col("features")[k]
    return rows.select("doc_id", "site", "section", (1 / (1 + F.exp(-odds))).alias("p_text"))


def _weight(groups: DataFrame, parent_rate: str) -> float:
    """How many documents the parent's rate counts for, from the spread of ``groups`` (n, s: documents and sum of p).

    By moments: squared differences from the parent's rate, less what
    sampling alone would give, are the spread between groups.
    """
    row = groups.where("n > 1").agg(
        F.sum(F.expr(f"n * pow(s / n - {parent_rate}, 2) - {parent_rate} * (1 - {parent_rate})")).alias("spread"),
        F.sum("n").alias("n"), F.avg(F.expr(f"{parent_rate} * (1 - {parent_rate})")).alias("noise")).first()
    if not row["n"] or row["spread"] <= 0:
        return MOST_WEIGHT
    return min(max(row["noise"] * row["n"] / row["spread"] - 1, LEAST_WEIGHT), MOST_WEIGHT)


def with_site_evidence(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``scored`` with p_site, the rate of the document's section, p_good and the verdict ``kept``.

    ``scored`` holds doc_id, site, section and p_text.  Null sites and
    sections form groups of their own.
    """
    p = F.least(F.greatest("p_text", F.lit(1e-6)), F.lit(1 - 1e-6))
    scored = reliable_checkpoint(scored.withColumn("p_text", p).fillna("", ["site", "section"]))
    overall = scored.agg(F.avg("p_text")).first()[0] or 0.5
    count = [F.count(F.lit(1)).alias("n"), F.sum("p_text").alias("s")]
    sections = reliable_checkpoint(scored.groupBy("site", "section").agg(*count))
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    weight = _weight(sites, f"{overall}D")
    sites = sites.select("site", F.expr(f"(s + {weight * overall}D) / (n + {weight}D)").alias("site_rate"))
    sections = sections.join(sites, "site")
    weight = _weight(sections, "site_rate")
    rates = sections.select("site", "section", F.expr(f"(s + {weight}D * site_rate) / (n + {weight}D)").alias("p_site"))
    good = 1 / (1 + F.exp(-(_log_odds(F.col("p_text")) - _log_odds(F.lit(overall)) + _log_odds(F.col("p_site")))))
    return scored.join(rates, ["site", "section"]).withColumn("p_good", good).withColumn("kept", F.col("p_good") >= threshold)


def document_site_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; its source is the site, and the source's texts of one language are a section."""
    scored = text_quality(table(spark, root, "documents"), table(spark, root, "labels"), F.col("source"), F.col("lang"))
    return with_site_evidence(scored).select("doc_id", "p_text", "p_site", "p_good", "kept")
