"""Which web addresses a crawl may use: listed rules first, and a classifier
for what no rule covers.

A rule names a host, its subdomains included, and the beginning of a path.
The addresses that rules decide are labelled examples.  From them
gradient-boosted trees learn how wanted and unwanted addresses look: their
length, depth, digits, entropy, parameters, and what is known of their host's
suffix and of their path's first segment.  The trees judge every other address.

Everything here is built from Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import corpus, settled

#: The crawl's usual rules: what to do with hosts and paths that begin so.
RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]

#: Host and path of an address; neither matches where ``://`` is missing.
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

LEXICAL = ["length", "host_length", "labels", "hyphens", "depth", "digits", "entropy", "parameters", "escapes", "fragment", "file_ending"]
OF_SUFFIX = ["suffix_urls", "segment_blocked", "suffix_blocked"]

#: Shares known from few labelled addresses are drawn to the wider group's
#: share as if so many more had been seen.
PRIOR = 20.0


def with_parts(urls: DataFrame) -> DataFrame:
    """``urls`` with the ``host``, its letters A-Z lower-cased, and the ``path``;
    both are empty for a null address or one without ``://``."""
    host, path = (F.coalesce(F.regexp_extract("url", _PARTS, i), F.lit("")) for i in (1, 2))
    return urls.withColumns({"host": F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), "path": path})


def matching_rule(rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; both
    are null where none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for action, text in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = text.partition("/")
        fits = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col("path").startswith(slash + path)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, action).otherwise(verdict)
    return rule, verdict


def with_lexical_features(urls: DataFrame) -> DataFrame:
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")

    def count(text: Column, kept: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{kept}]+", "")).cast("double")

    size = F.greatest(F.length(url), F.lit(1))
    letters = F.split(F.lower(url), "")
    shares = F.transform(F.array_distinct(letters), lambda c: (size - F.length(F.replace(F.lower(url), c, F.lit("")))) / size)
    entropy = F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    return urls.withColumns({
        "length": F.length(url).cast("double"),
        "host_length": F.length(host).cast("double"),
        "labels": count(host, "."),
        "hyphens": count(host, "-"),
        "depth": count(path, "/"),
        "digits": count(url, "0-9") / size,
        "entropy": entropy,
        "parameters": F.when(url.contains("?"), 1 + count(F.substring_index(url, "?", -1), "&")).otherwise(0.0),
        "escapes": count(url, "%"),
        "fragment": url.contains("#").cast("double"),
        "file_ending": path.rlike(r"\.[A-Za-z0-9]{1,5}$").cast("double"),
        "suffix": F.substring_index("host", ".", -1),
        "segment": F.regexp_extract("path", "^/([^/]*)/", 1),
    })


def suffix_statistics(measured: DataFrame) -> DataFrame:
    """What is known of each host suffix and first path segment: how many
    addresses the suffix has, and the share of blocked ones among the labelled
    addresses of one half, for the segment anywhere and for both together.
    Trees learn from the other half, so no address meets its own label."""
    known = measured["half"] & measured["label"].isNotNull()
    counts = measured.groupBy("suffix", "segment").agg(
        F.count("*").alias("urls"),
        F.count(F.when(known, 1)).alias("known"),
        F.coalesce(F.sum(F.when(known, F.col("label"))), F.lit(0.0)).alias("blocked"),
    )

    def share(blocked: Column, seen: Column, otherwise: Column) -> Column:
        return (blocked + PRIOR * otherwise) / (seen + PRIOR)

    of_segment = counts.groupBy("segment").agg(share(F.sum("blocked"), F.sum("known"), F.lit(0.5)).alias("segment_blocked"))
    of_suffix = counts.groupBy("suffix").agg(F.log1p(F.sum("urls")).alias("suffix_urls"))
    both = share(F.col("blocked"), F.col("known"), F.col("segment_blocked")).alias("suffix_blocked")
    return counts.join(of_segment, "segment").join(of_suffix, "suffix").select("suffix", "segment", "suffix_urls", "segment_blocked", both)


def judge(measured: DataFrame, per_label: int = 20_000, trees: int = 20) -> DataFrame:
    """``measured`` with ``score``, the trees' probability that an address is
    unwanted.

    They learn from at most ``per_label`` labelled addresses of each kind,
    chosen by a hash.  If all labels agree, so do the scores; without labels
    nothing is unwanted."""
    lessons = measured.where("label is not null and not half")
    kinds = [r["label"] for r in lessons.select("label").distinct().collect()]
    if len(kinds) < 2:
        return measured.withColumn("score", F.lit(kinds[0] if kinds else 0.0))
    vectors = VectorAssembler(inputCols=[*LEXICAL, *OF_SUFFIX], outputCol="features")
    different = lessons.dropDuplicates(["url"])
    some = [different.where(F.col("label") == kind).orderBy(F.xxhash64("url"), "url").limit(per_label) for kind in (0.0, 1.0)]
    sample = settled(vectors.transform(some[0].unionByName(some[1])).select("features", "label"))
    model = GBTClassifier(maxIter=trees, maxDepth=4, seed=7).fit(sample)
    return model.transform(vectors.transform(measured)).withColumn("score", vector_to_array("probability")[1])


def filter_urls(urls: DataFrame, rules: Sequence[tuple[str, str]] = tuple(RULES), labelled: DataFrame | None = None, most_score: float = 0.5) -> DataFrame:
    """``(page_id, host, path, rule, verdict, score)`` for each row of
    ``urls(page_id, url)``.

    ``rules`` are pairs of ``allow`` or ``block`` and a host with the
    beginning of a path; the longest fitting one decides.  The trees decide
    the rest and learn from the addresses that rules cover, or from
    ``labelled(url, label)`` where 1 is unwanted.  A null address, an empty one
    and one without ``://`` have no host and fit no rule, so they are judged
    like others.  Repeated rows give repeated results, an empty table none.
    """
    rows = with_parts(urls.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.lit(True).alias("asked")))
    rule, decided = matching_rule(rules)
    rows = rows.withColumns({"rule": rule, "decided": decided})
    by_rule = F.when(F.col("decided") == "block", 1.0).when(F.col("decided") == "allow", 0.0)
    rows = rows.withColumn("label", by_rule if labelled is None else F.lit(None).cast("double"))
    if labelled is not None:
        known = with_parts(labelled.select(F.lit(None).cast("long").alias("page_id"), F.col("url").cast("string"), F.lit(False).alias("asked"), F.col("label").cast("double")))
        rows = rows.unionByName(known, allowMissingColumns=True)
    measured = with_lexical_features(rows).withColumn("half", F.pmod(F.xxhash64("url"), F.lit(2)) == 0)
    measured = measured.join(suffix_statistics(measured), ["suffix", "segment"])
    judged = judge(measured).where("asked")
    verdict = F.coalesce("decided", F.when(F.col("score") > most_score, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address may be used."""
    return filter_urls(corpus(spark, folder, "pages"))
