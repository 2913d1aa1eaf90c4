"""Language of web pages, from all evidence at once.

Each page's text speaks for a language by its byte trigrams, and so do the
language that its markup declares and the pages of the same host, domain and
address suffix.  Bayes' rule adds these up.  Nothing needs labels: trigram
statistics come from the declared languages, which are mostly right, and how
far a declaration can be trusted from how often the texts contradict it.

Host priors shrink hosts towards their domain, domains towards their suffix
and suffixes towards all pages.  They are sums by group, so a host with a
large share of all pages is combined before the shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.llm.tables import table
from audiencekit.operators.sizing import reliable_checkpoint

BUCKETS = 4096
#: As many pages the next wider group counts for in the prior of a host, domain or suffix.
WIDER_WEIGHT = 10.0
_TAG = re.compile(r"<(?:(!--)|(script|style)\b|(html)\b)?", re.IGNORECASE)
_CLOSING = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in ("script", "style")} | {"!--": re.compile("-->"), "": re.compile(">")}
_ATTRIBUTE = re.compile(r"""([^\s=>"'/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_CODE = re.compile(r"\s*([A-Za-z]{2,3})(?![A-Za-z])")
_FOLDED = np.arange(256, dtype=np.int64)
_FOLDED[65:91] += 32
_FOLDED[[9, 10, 13]] = 32


def _language_of(tag: str) -> str:
    """The language code in the lang attribute of a tag, or else in xml:lang."""
    values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in reversed(list(_ATTRIBUTE.finditer(tag)))}
    found = _CODE.match(values.get("lang") or values.get("xml:lang") or "")
    return found[1].lower() if found else ""


def read_page(html: str | None) -> tuple[str, str]:
    """(visible text, language that the first html tag declares or an empty string).

    Tags, comments, scripts and styles are hidden; one that never ends is
    text.  An end that isn't found once is not looked for again, so the time
    grows with the length of the page, whatever is in it.
    """
    html, shown, at, declared = html or "", [], 0, None
    missing: set[str] = set()
    while tag := _TAG.search(html, at):
        shown.append(html[at : tag.start()])
        end = None
        for kind in (tag[1] or (tag[2] or "").lower(), ""):
            if kind not in missing:
                end = _CLOSING[kind].search(html, tag.end())
                if end:
                    break
                missing.add(kind)
        if not end:
            shown.append(html[tag.start() : tag.end()])
            at = tag.end()
            continue
        if tag[3] and declared is None:
            declared = _language_of(html[tag.end() : end.start()])
        at = end.end()
    return " ".join([*shown, html[at:]]), declared or ""


def trigram_counts(text: str) -> np.ndarray:
    """How many byte trigrams of a text fall into each of 4096 classes."""
    data = _FOLDED[np.frombuffer(text.encode(), np.uint8)]
    data = data[~((data == 32) & (np.append(0, data[:-1]) == 32))]
    grams = (data[:-2] * 961 + data[1:-1] * 31) * 31 + data[2:] * 7 if len(data) > 2 else data[:0]
    return np.bincount((grams * 2654435761 >> 16) & BUCKETS - 1, minlength=BUCKETS)


def address_parts(url: str | None) -> tuple[str, str, str]:
    """(host, its last two labels, its last label), empty where there are none."""
    try:
        host = (urlsplit(url or "").hostname or "").rstrip(".")
    except ValueError:
        host = ""
    labels = host.split(".")
    return host, ".".join(labels[-2:]), labels[-1]


def _declared_trigrams(pages: DataFrame) -> DataFrame:
    """(language, bucket, n) summed over all pages that declare a language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for html in batch.column(0):
                text, language = read_page(html.as_py())
                if language:
                    sums[language] = sums.get(language, 0) + trigram_counts(text)
        for language, n in sums.items():
            held = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(held)), pa.array(held), pa.array(n[held])],
                                             ["language", "bucket", "n"])

    return pages.select("html").mapInArrow(count, "language string, bucket bigint, n bigint").groupBy(
        "language", "bucket").agg(F.sum("n").alias("n"))


def _vector_sum(name: str, size: int) -> Column:
    return F.array(*[F.sum(F.col(name)[i]) for i in range(size)])


def page_languages(pages: DataFrame) -> DataFrame:
    """(page_id, host, declared, text_language, language, probability) of each row of ``pages`` (page_id, url, html).

    ``text_language`` goes by the text alone.  Languages are those that some
    page declares; if none does, both are null.  A page without text is judged
    by its declaration and its host, one without an address by the rest.
    """
    pages = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"))
    counts = _declared_trigrams(pages).collect()  # 4096 classes a language
    languages = sorted({r["language"] for r in counts})
    if not languages:
        none = F.lit(None)
        return pages.select("page_id", F.lit("").alias("host"), F.lit("").alias("declared"), none.cast("string").alias("text_language"),
                            none.cast("string").alias("language"), none.cast("double").alias("probability"))
    seen = np.full((len(languages), BUCKETS), 0.5)
    for r in counts:
        seen[languages.index(r["language"]), r["bucket"]] += r["n"]
    chances = np.log(seen / seen.sum(axis=1, keepdims=True)).T / 3  # neighbouring trigrams share most letters

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                rows = batch.slice(lo, 500)
                texts, declared = zip(*map(read_page, rows.column(2).to_pylist()))
                evidence = np.array([trigram_counts(x) for x in texts]) @ chances
                evidence -= evidence.max(axis=1, keepdims=True)
                weights = np.exp(evidence)
                weights /= weights.sum(axis=1, keepdims=True)
                address = list(zip(*map(address_parts, rows.column(1).to_pylist())))
                vectors = [pa.array(list(v), pa.list_(pa.float64())) for v in (evidence, weights)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), *[pa.array(x, pa.string()) for x in address],
                     pa.array(declared, pa.string()), *vectors],
                    ["page_id", "host", "domain", "suffix", "declared", "evidence", "weights"])

    read_pages = reliable_checkpoint(pages.mapInArrow(
        read, "page_id bigint, host string, domain string, suffix string, declared string, "
              "evidence array<double>, weights array<double>"))
    size = len(languages)
    total = [F.count(F.lit(1)).alias("n"), _vector_sum("weights", size).alias("s")]
    again = [F.sum("n").alias("n"), _vector_sum("s", size).alias("s")]
    hosts = reliable_checkpoint(read_pages.groupBy("host", "domain", "suffix").agg(*total))
    domains = hosts.groupBy("domain", "suffix").agg(*again)
    suffixes = domains.groupBy("suffix").agg(*again)
    everywhere = suffixes.agg(*again).select(F.expr("transform(s, x -> (x + 0.5) / (n + 0.5 * size(s)))").alias("rate"))
    overall = everywhere.first()["rate"] or [1 / size] * size
    shrunk = lambda wider: F.expr(f"zip_with(s, {wider}, (x, y) -> (x + {WIDER_WEIGHT} * y) / (n + {WIDER_WEIGHT}))")
    suffixes = suffixes.withColumn("wider", F.array(*map(F.lit, overall))).select("suffix", shrunk("wider").alias("suffix_rate"))
    domains = domains.join(suffixes, "suffix").select("domain", shrunk("suffix_rate").alias("domain_rate"))
    hosts = hosts.join(domains, "domain").select("host", "n", "s", "domain_rate")

    # How often pages in each language declare this one; a page that declares none says nothing.
    trust = read_pages.where("declared != ''").groupBy("declared").agg(_vector_sum("weights", size).alias("said"))
    spoken = trust.agg(_vector_sum("said", size)).first()[0]
    trust = trust.withColumn("spoken", F.array(*map(F.lit, spoken))).select("declared", F.expr(
        f"zip_with(said, spoken, (x, y) -> ln((x + 0.5) / (y + 0.5 * {size})))").alias("trust"))

    joined = read_pages.join(hosts, "host").join(trust, "declared", "left")
    # A page's own text doesn't count for its host's prior.
    prior = f"zip_with(zip_with(s, weights, (x, y) -> greatest(x - y, 0D)), domain_rate, (x, y) -> ln((x + {WIDER_WEIGHT} * y) / (n - 1 + {WIDER_WEIGHT})))"
    joined = joined.withColumn("odds", F.expr(
        f"zip_with(zip_with(evidence, {prior}, (x, y) -> x + y), coalesce(trust, transform(evidence, x -> 0D)), (x, y) -> x + y)"))
    joined = joined.withColumn("most", F.array_max("odds"))
    named = F.array(*map(F.lit, languages))
    return joined.select(
        "page_id", "host", "declared",
        F.element_at(named, F.array_position("evidence", F.array_max("evidence")).cast("int")).alias("text_language"),
        F.element_at(named, F.array_position("odds", F.col("most")).cast("int")).alias("language"),
        F.expr("1 / aggregate(odds, 0D, (total, x) -> total + exp(x - most))").alias("probability"))


def page_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of every web page of the corpus."""
    return page_languages(table(spark, root, "pages"))
