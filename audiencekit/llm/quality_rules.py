"""Document quality by weak supervision: rules vote, their accuracies are learnt.

Each rule looks at one statistic of a text and votes good (1), bad (-1) or
abstains (0).  No rule decides alone.  Expectation-maximisation over the vote
patterns of the whole corpus estimates how often good and bad documents draw
each vote, and Bayes' rule turns a document's votes into the probability that
it is good.  There are at most 3^6 vote patterns whatever the corpus size, so
an EM step reads that small table, not the texts.

Everything is a DataFrame or SQL expression; a text never leaves the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.llm.tables import let, table
from audiencekit.operators.sizing import reliable_checkpoint

# Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = (
    "the of and to in a is that for it with as was on be by this are from or an "
    "der die und den das von zu mit sich des auf ist im dem nicht ein eine "
    "de la le et les du en un une que est pour dans par au qui sur "
    "el los las del y se por con para su al lo como"
).split()

WORD_GAP = r"[\x20\x09-\x0D]+"

# Votes of each rule: (name, good when, bad when), over the statistics below.
RULES = (
    ("symbols", "n_symbols * 50 <= n_words", "n_symbols * 10 > n_words"),
    ("repeated_words", "n_repeat_words * 10 <= n_words", "n_repeat_words * 10 > n_words * 3"),
    ("repeated_lines", "n_dup_lines * 10 <= n_lines", "n_dup_lines * 10 > n_lines * 3"),
    ("word_length", "word_chars BETWEEN n_words * 3 AND n_words * 9", "word_chars NOT BETWEEN n_words * 2 AND n_words * 12"),
    ("capitals", "n_capitals * 10 <= word_chars", "n_capitals * 10 > word_chars * 3"),
    ("function_words", "n_function_words * 20 >= n_words", "n_function_words * 50 < n_words"),
)
# A good document draws a wrong vote from a rule at most this often.  Bad
# documents come in many kinds, each known to a few rules only; without the
# bound, EM would take the rarer kinds for good ones.
MOST_FALSE_ALARMS = 0.01
VOTES = [f"vote_{name}" for name, _, _ in RULES]


def _repeat_words_sql(words: str) -> str:
    """Words in 3-word windows that occur at least twice in the array ``words``.

    Window hashes are packed with their positions into longs and sorted, so
    equal windows become neighbours; the full hashes confirm a match.  Each
    repeated window covers its own words or, before an overlapping one, the
    words up to it.
    """
    same = ("shiftright(x, b) = shiftright(s[{0}], b) AND "
            "h[int(x & m)] = h[int(s[{0}] & m)]")
    repeated = (f"filter(s, (x, i) -> (i > 0 AND {same.format('i - 1')}) "
                f"OR (i < size(s) - 1 AND {same.format('i + 1')}))")
    covered = ("aggregate(zip_with(p, slice(p, 2, size(p)), (x, y) -> least(3L, coalesce(y - x, 3L))), "
               "0L, (total, x) -> total + x)")
    covered = f"if(size(p) = 0, 0L, {covered})"
    body = let(f"sort_array(transform({repeated}, x -> x & m))", "p", covered)
    body = let("sort_array(transform(h, (x, i) -> shiftleft(shiftrightunsigned(x, b), b) | bigint(i)))", "s", body)
    body = let("shiftleft(1L, b) - 1", "m", body)
    body = let("length(bin(size(w)))", "b", body)
    body = let("transform(slice(w, 1, size(w) - 2), (x, i) -> xxhash64(x, w[i + 1], w[i + 2]))", "h", body)
    return let(words, "w", f"if(size(w) < 4, 0L, {body})")


def text_statistics(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per document with the counts that the rules look at.

    A null text counts as empty; every count of an empty text is 0.  Words are
    runs of characters other than blanks and line or tab controls.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    listed = ", ".join(f"'{w}'" for w in sorted(set(FUNCTION_WORDS)))
    base = docs.select(F.col(id_col).alias("doc_id"), text.alias("t"))
    words = base.withColumn("w", F.expr(f"array_remove(split(t, r'{WORD_GAP}'), '')"))
    lines = "filter(split(t, '\\n'), x -> x rlike r'[^\\x20\\x09-\\x0D]')"
    return words.select(
        "doc_id",
        F.size("w").cast("long").alias("n_words"),
        F.expr("bigint(char_length(array_join(w, '')))").alias("word_chars"),
        F.expr("bigint(regexp_count(t, '[#*$%&|<>]'))").alias("n_symbols"),
        F.expr(let(lines, "l", "named_struct('n', bigint(size(l)), 'dup', bigint(size(l) - size(array_distinct(l))))")).alias("lines"),
        F.expr(_repeat_words_sql("w")).alias("n_repeat_words"),
        F.expr(r"bigint(regexp_count(t, r'\p{Lu}'))").alias("n_capitals"),
        F.expr(f"bigint(size(filter(w, x -> x IN ({listed}))))").alias("n_function_words"),
    ).select("*", F.col("lines.n").alias("n_lines"), F.col("lines.dup").alias("n_dup_lines")).drop("lines")


def votes(stats: DataFrame) -> DataFrame:
    """``stats`` with one vote column (-1, 0 or 1) per rule; all abstain on a text without words."""
    return stats.select("*", *[
        F.expr(f"CASE WHEN n_words = 0 THEN 0 WHEN {good} THEN 1 WHEN {bad} THEN -1 ELSE 0 END").alias(f"vote_{name}")
        for name, good, bad in RULES])


def _good_probability(model: dict) -> Column:
    """Posterior probability that a document is good, from its vote columns."""
    odds = F.lit(math.log(model["prior"] / (1 - model["prior"])))
    for v in VOTES:
        good, bad = model[v]  # chance of a vote "good" by a good and by a bad document
        odds = odds + (F.when(F.col(v) == 1, math.log(good / bad))
                       .when(F.col(v) == -1, math.log((1 - good) / (1 - bad))).otherwise(0.0))
    return 1 / (1 + F.exp(-odds))


def fit_vote_model(voted: DataFrame, steps: int = 30, tolerance: float = 1e-4) -> dict:
    """Estimate each rule's accuracies and the share of good documents by EM.

    ``voted`` holds the vote columns.  Returns the prior and, per rule, the
    chance that its vote is "good" for a good and for a bad document.  Starts
    from rules that see half of the bad documents.  An empty table gives the
    starting values.
    """
    patterns = reliable_checkpoint(voted.groupBy(*VOTES).agg(F.count(F.lit(1)).alias("n")).coalesce(1))
    model = {"prior": 0.8} | {v: (1 - MOST_FALSE_ALARMS, 0.5) for v in VOTES}
    for _ in range(steps):
        scored = patterns.select("*", (F.col("n") * _good_probability(model)).alias("g"))
        scored = scored.withColumn("b", F.col("n") - F.col("g"))
        sums = scored.agg(F.sum("n").alias("n"), F.sum("g").alias("g"), *[
            F.sum(F.when(F.col(v) == side, F.col(c)).otherwise(0.0)).alias(f"{v}_{c}_{side}")
            for v in VOTES for c in "gb" for side in (1, -1)]).first()
        if not sums["n"]:
            return model
        # One pseudo-document on each side keeps estimates off 0 and 1.
        rate = lambda v, c: (sums[f"{v}_{c}_1"] + 1) / (sums[f"{v}_{c}_1"] + sums[f"{v}_{c}_-1"] + 2)
        new = {"prior": (sums["g"] + 1) / (sums["n"] + 2)} | {
            v: (max(rate(v, "g"), 1 - MOST_FALSE_ALARMS), rate(v, "b")) for v in VOTES}
        moved = max([abs(new["prior"] - model["prior"])] + [abs(a - b) for v in VOTES for a, b in zip(new[v], model[v])])
        model = new
        if moved < tolerance:
            break
    return model


def quality_verdicts(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                     threshold: float = 0.5) -> DataFrame:
    """Counts, votes, probability of being good and verdict, one row per document.

    ``base_failed`` marks texts of under 50 words or with over half of their
    words in repeated 3-word windows; these are rejected outright.  Any other
    document is kept when its probability reaches ``threshold``.  Null and
    empty texts fail; repeated rows each get a row.
    """
    voted = reliable_checkpoint(votes(text_statistics(docs, text_col, id_col)))
    model = fit_vote_model(voted)
    failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return (voted.withColumn("base_failed", failed).withColumn("p_good", _good_probability(model))
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= threshold)))


def keep_good(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose document is kept, all columns unchanged.

    Rows with a null id are judged together and go.
    """
    kept = quality_verdicts(docs, id_col=id_col).where("kept").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(kept, id_col, "left_semi").select(*docs.columns)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdict of every document of the corpus."""
    out = quality_verdicts(table(spark, root, "documents"))
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                      "base_failed", "kept", "p_good", *VOTES)
