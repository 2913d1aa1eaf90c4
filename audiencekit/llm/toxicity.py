"""Toxicity of documents: boosted trees over a few dense features, calibrated.

The features are densities of insults, how many of them stand near a
second-person word, disguised spellings, capitals and punctuation.  Besides a
list of known insults, word beginnings that mark toxic documents are learnt, as
no list knows every language and ending.  Labelled documents are dealt to
three tasks: learning these beginnings, boosting trees, and isotonic regression
that turns the trees' margin into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.llm.tables import table
from audiencekit.llm.text_features import surface_features
from audiencekit.operators.sizing import reliable_checkpoint

# Insults in English, German, French and Spanish.
INSULTS = frozenset((
    "idiot idiots stupid moron morons imbecile dumb dumbass fool loser losers pathetic worthless disgusting "
    "scum trash garbage clown vermin filth filthy parasite degenerate retard retarded bastard bitch asshole "
    "shit fuck fucking crap jerk creep pig ugly freak coward liar "
    "idioten trottel dummkopf arschloch abschaum versager widerlich dreck "
    "imbécile connard salaud crétin débile ordure minable "
    "idiota imbécil estúpido estúpida basura cabrón asqueroso inútil escoria"
).split())
# Second-person words of the same languages.
YOU = frozenset("you your yours you're u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre tú ti usted ustedes".split())
_DISGUISES = str.maketrans("013457@$!*", "oieastasi_")
_EDGES = ".,;:!?\"'()[]{}<>#*$%&|-_"
NEAR = 5
STEM_LENGTHS = (4, 5, 6, 7)
#: Word beginnings kept at most, the most telling first; and how telling they
#: must be: a G statistic that chance exceeds about once in a million.
MOST_STEMS, LEAST_G = 5000, 25
FEATURES = "doc_id bigint, features array<double>"


def _insult_features(text: str | None, stems: frozenset[str]) -> list[float]:
    """Per word: insults, distinct ones, those near a second-person word, disguised ones, second-person words, learnt stems."""
    words = (text or "").lower().split()
    if not words:
        return [0.0] * 8
    hits, yous, disguised, marked = [], [], 0, 0
    for i, word in enumerate(words):
        bare = word if word.isalpha() else word.strip(_EDGES)
        if bare[:4] in stems and any(bare[:k] in stems for k in STEM_LENGTHS[1:]):
            marked += 1
        if bare in INSULTS:
            hits.append((i, bare))
        elif bare in YOU:
            yous.append(i)
        elif bare and not bare.isalpha() and (plain := bare.translate(_DISGUISES)) in INSULTS:
            hits.append((i, plain))
            disguised += 1
    near = 0
    if yous and hits:
        at = np.array([i for i, _ in hits])
        after = np.searchsorted(yous, at)
        held = np.array([-1 << 40, *yous, 1 << 40])
        near = int(((held[after + 1] - at <= NEAR) | (at - held[after] <= NEAR)).sum())
    n = len(words)
    return [len(hits), len(hits) / n, len({w for _, w in hits}), near / n, disguised / n, len(yous) / n, marked, marked / n]


def telling_stems(texts: DataFrame) -> frozenset[str]:
    """Word beginnings that mark toxic documents, from (text, label) rows.

    Each comes with its first four letters, by which words are looked up.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: tuple[Counter, Counter] = (Counter(), Counter())
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = {w if w.isalpha() else w.strip(_EDGES) for w in (text or "").lower().split()}
                seen[label > 0].update({w[:k] for w in words for k in STEM_LENGTHS[1:] if len(w) >= k})
            stems = list(seen[0] | seen[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(stems, pa.string()), *[pa.array([side[s] for s in stems], pa.int64()) for side in seen]],
                ["stem", "clean", "toxic"])

    n = {r["toxic"]: r["count"] for r in texts.groupBy((F.col("label") > 0).alias("toxic")).count().collect()}
    if len(n) < 2:
        return frozenset()
    share = n[True] / (n[True] + n[False])
    found = texts.select("text", "label").mapInArrow(count, "stem string, clean bigint, toxic bigint")
    found = found.groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    found = found.where(f"toxic >= 5 * {share} * (toxic + clean)").withColumn("g", F.expr(
        f"2 * (toxic * ln(toxic / ((toxic + clean) * {share})) + "
        f"if(clean = 0, 0, clean * ln(clean / ((toxic + clean) * {1 - share}))))"))
    best = found.where(f"g >= {LEAST_G}").orderBy(F.desc("g"), "stem").limit(MOST_STEMS).collect()
    return frozenset(x for r in best for x in (r["stem"], r["stem"][:4]))


def toxicity_scores(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                    trees: int = 20, depth: int = 3, seed: int = 7) -> DataFrame:
    """(doc_id, score): the probability that each document is toxic.

    ``labels`` holds (doc_id, toxic) with 0 or 1 for the documents to learn
    from; null labels are left out.  Two fifths teach word beginnings, two
    fifths the trees, one fifth calibrates.  If those of one of the last two
    tasks aren't of both kinds, every score is the share of toxic labels, or 0
    without labels.  Null and empty texts are scored like any other.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select(
        "doc_id", F.col("toxic").cast("double").alias("label"), F.expr("pmod(xxhash64(doc_id), 5)").alias("part"))
    stems = telling_stems(texts.join(known.where("part >= 3"), "doc_id"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                rows = batch.slice(lo, 500)
                own = np.array([_insult_features(text.as_py(), stems) for text in rows.column(1)], float)
                found = np.concatenate([own, surface_features(rows.column(1))], axis=1)
                values = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), found.shape[1]).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([rows.column(0), values], ["doc_id", "features"])

    scored = reliable_checkpoint(texts.mapInArrow(features, FEATURES)).withColumn("features", array_to_vector("features"))
    known = reliable_checkpoint(scored.join(known.where("part < 3"), "doc_id").withColumn("calibrates", F.expr("part = 0")))
    kinds = {r["calibrates"]: r for r in known.groupBy("calibrates").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic")).collect()}
    if len(kinds) < 2 or any(not 0 < r["toxic"] < r["n"] for r in kinds.values()):
        share = sum(r["toxic"] for r in kinds.values()) / max(sum(r["n"] for r in kinds.values()), 1)
        return scored.select("doc_id", F.lit(float(share)).alias("score"))
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.2, seed=seed).fit(known.where("NOT calibrates"))

    def margins(rows: DataFrame) -> DataFrame:
        return model.transform(rows).withColumn("margin", vector_to_array("rawPrediction")[1])

    scale = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="score").fit(
        margins(known.where("calibrates")).select("margin", "label"))
    return scale.transform(margins(scored).select("doc_id", "margin")).select(
        "doc_id", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document of the corpus, with a third of all documents held out from learning."""
    held_out = F.expr("crc32(string(doc_id)) % 3 = 1")
    labels = table(spark, root, "labels").select("doc_id", "toxic").where(~held_out)
    scores = toxicity_scores(table(spark, root, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))
