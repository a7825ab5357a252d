"""Secrets in texts: candidates by pattern, false positives removed by a
random forest.

A candidate is a long run of key-like characters with a digit, any value that
is assigned to a secret's name, or the password in an address.  Checksums,
identifiers and parts of addresses look the same, so the forest judges each
candidate by its length, its character transitions, how much of it ordinary
words cover, its document's path and the words beside it.  It learns from
labelled findings; where none are given, findings whose surroundings name
them clearly are labelled by rule.

Everything here is built from Spark's own expressions.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import corpus, settled

LONG_RUN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+={0,2}"

#: The password in an address such as ``scheme://user:password@host``.
ADDRESS_PASSWORD = r"(?<=:)(?<=://[^\s/:@]{0,64}:)[^\s/]+(?=@)"

#: A value of any length assigned to a secret's name: up to the closing quote,
#: or without the punctuation that follows it.
_NAMED = r"""(?i:secret|token|passw|pwd|api.?key|access.?key|private.?key|auth|credential)[A-Za-z0-9_.-]{0,20}["']?\s{0,3}[:=]\s{0,3}"""
NAMED_VALUE = rf"""(?<=[:=]\s{{0,3}}["'`]?)(?!(?i:bearer|basic)\s)(?:(?<={_NAMED}")[^\s"]+|(?<={_NAMED}')[^\s']+|(?<={_NAMED}`)[^\s`]+|(?<={_NAMED})[^\s"'`:=]\S*(?<![,;.)\]}}>"'`]))"""

CANDIDATE = f"{ADDRESS_PASSWORD}|{NAMED_VALUE}|{LONG_RUN}"

#: Values that stand for another one: constants, calls and placeholders.
REFERENCE = r"(?i)^(none|null|nil|true|false|undefined|str|string)$|^[a-z_][a-z0-9_.]*[(\[]|^[$%]?[{<(]"

#: Names that announce a secret, and names that announce something public.
SECRET_NAMES = r"(?i)(secret|token|passw|pwd|api.?key|access.?key|private.?key|auth|credential|bearer)"
PUBLIC_NAMES = r"(?i)(sha\d*|md5|commit|checksum|digest|hash|uuid|guid|revision|build|version|isbn|order|card|phone|https?)"

#: How keys of well-known services begin; these are secrets wherever they stand.
KEY_FORMATS = r"^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[opsur]_[A-Za-z0-9]{30,}$|^github_pat_|^glpat-|^xox[abeprs]-|^sk[-_]|^AIza[A-Za-z0-9_-]{35}$|^npm_|^eyJ[A-Za-z0-9_-]+"

#: The name and sign before a value that is assigned to it.
ASSIGNED = r"""[A-Za-z0-9_.-]+["']?\s*[:=]\s*["']?$"""

#: Words that keys made by a machine do not hold.
ORDINARY = r"(?i)(example|sample|test|dummy|change|your|name|user|admin|value|data|file|page|image|index|default|the|and|with|from|http|www|com)"

#: Paths whose files hold made-up keys.
SAMPLE_PATHS = r"(?i)(test|example|sample|fixture|doc|mock|demo)"

FEATURES = ["length", "transitions", "digits", "capitals", "variety", "ordinary", "sample_path", "secret_name", "public_name", "assigned", "quoted", "reference"]

MASK = "[secret]"


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """``(doc_id, path, value, position, before, after)``: each candidate of
    ``docs(doc_id, text, <path>)`` with 40 characters on either side."""
    found = docs.select(F.col("doc_id").cast("long"), F.col(path).cast("string").alias("path"), F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("values"), "text")
    found = found.where(F.size("values") > 0).withColumn("parts", F.split("text", CANDIDATE, -1))
    around = F.expr("""transform(values, (v, i) -> struct(v as value, i as nth, right(parts[i], 40) as before, left(parts[i + 1], 40) as after))""")
    return found.select("doc_id", "path", F.inline(around))


def features(found: DataFrame) -> DataFrame:
    value, before = F.col("value"), F.col("before")
    size = F.length(value)
    runs = F.length(F.regexp_replace(value, "[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+", "."))

    def says(text: Column, pattern: str) -> Column:
        return F.coalesce(text.rlike(pattern), F.lit(False)).cast("double")

    in_address = says(before, "://[^\\s/:@]*:$") * says(F.col("after"), "^@")
    return found.select(
        "*",
        size.cast("double").alias("length"),
        (runs / size).alias("transitions"),
        (F.length(F.regexp_replace(value, "[^0-9]+", "")) / size).alias("digits"),
        (F.length(F.regexp_replace(value, "[^A-Z]+", "")) / size).alias("capitals"),
        (F.size(F.array_distinct(F.split(value, ""))) / size).alias("variety"),
        (1 - F.length(F.regexp_replace(value, ORDINARY, "")) / size).alias("ordinary"),
        says(F.col("path"), SAMPLE_PATHS).alias("sample_path"),
        F.greatest(says(before, SECRET_NAMES), in_address).alias("secret_name"),
        (says(before, PUBLIC_NAMES) * (1 - in_address)).alias("public_name"),
        says(before, ASSIGNED).alias("assigned"),
        says(before, "[\"'`]$").alias("quoted"),
        says(value, REFERENCE).alias("reference"),
    )


def label_by_rule(measured: DataFrame) -> DataFrame:
    """``measured`` with ``label``: 1 where the value has a known key's format
    or is assigned to a secret's name, 0 where a public name stands beside it or no name does, or
    ordinary words fill it or it refers to another value, and null where the surroundings leave it open."""
    named = (F.col("secret_name") == 1) & (F.col("assigned") == 1)
    public = (F.col("public_name") == 1) | (F.col("ordinary") > 0.3) | (F.col("digits") == 1)
    reference = F.col("reference") == 1
    plain = (F.col("secret_name") == 0) & (F.col("assigned") == 0)
    return measured.withColumn("label", F.when(F.col("value").rlike(KEY_FORMATS) | (named & ~public & ~reference), 1.0).when(reference | (~named & (public | plain)), 0.0))


def lessons(labelled: DataFrame, kind: float, most: int) -> DataFrame:
    """At most ``most`` different findings with the label ``kind``, chosen by
    a hash.  Copies of a finding count once."""
    different = labelled.where(F.col("label") == kind).groupBy("value", "before").agg(F.min(F.struct(*FEATURES, "label")).alias("of"))
    return different.orderBy(F.xxhash64("value", "before"), "value", "before").limit(most).select("value", "before", "of.*")


def judge(measured: DataFrame, labelled: DataFrame, per_label: int = 20_000, trees: int = 20) -> DataFrame:
    """``measured`` with ``score``, the forest's probability of a secret.

    The forest learns from at most ``per_label`` different labelled findings
    of each kind.  If all labels agree, so do the scores; without
    labels nothing is called a secret."""
    kinds = [r["label"] for r in labelled.where("label is not null").select("label").distinct().collect()]
    if len(kinds) < 2:
        return measured.withColumn("score", F.lit(kinds[0] if kinds else 0.0))
    some = [lessons(labelled, kind, per_label) for kind in (0.0, 1.0)]
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    sample = settled(vectors.transform(some[0].unionByName(some[1])).select("features", "label"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=6, seed=7).fit(sample)
    return forest.transform(vectors.transform(measured)).withColumn("score", vector_to_array("probability")[1])


def find_secrets(docs: DataFrame, path: str = "source", labelled: DataFrame | None = None, least_score: float = 0.5) -> DataFrame:
    """Every candidate of ``docs(doc_id, text, <path>)``: ``(doc_id, nth,
    value, before, score, is_secret)``, where ``nth`` counts a text's
    candidates from 0.

    ``labelled(path, value, before, after, label)`` holds known findings.
    Whole texts are searched.  Null and empty texts have no candidate, a null
    path says nothing, repeated rows give repeated findings, and an empty
    table gives none.
    """
    measured = settled(features(candidates(docs, path)))
    known = features(labelled) if labelled is not None else label_by_rule(measured)
    judged = judge(measured, known)
    return judged.select("doc_id", "nth", "value", "before", "score", (F.col("score") >= least_score).alias("is_secret"))


def mask_secrets(docs: DataFrame, path: str = "source") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by a mask, and
    ``n_chars`` following it if there is such a column.  A short secret can be
    an ordinary word elsewhere, so it is replaced only where a candidate stands.  Texts without a
    candidate are neither joined nor shuffled.  Rows are told apart by id and
    text together, so repeated and missing ids do no harm."""
    key = F.xxhash64("doc_id", "text")
    secrets = find_secrets(docs.select(key.alias("doc_id"), "text", path), path).where("is_secret").groupBy(F.col("doc_id").alias("_doc")).agg(F.sort_array(F.collect_set("value"), asc=False).alias("_secrets"))
    has_candidate = F.coalesce(F.col("text").rlike(CANDIDATE), F.lit(False))
    masked = docs.where(has_candidate).join(secrets, key == F.col("_doc"), "left")
    known = F.coalesce("_secrets", F.array().cast("array<string>"))
    in_place = F.zip_with(F.split("text", CANDIDATE, -1), F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)), lambda part, value: F.concat(part, F.when(F.array_contains(known, value), MASK).otherwise(F.coalesce(value, F.lit("")))))
    long = F.filter(known, lambda s: F.length(s) >= 16)
    masked = masked.withColumn("text", F.aggregate(long, F.array_join(in_place, ""), lambda t, s: F.replace(t, s, F.lit(MASK)))).drop("_doc", "_secrets")
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.where(~has_candidate).unionByName(masked)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate in the documents, judged."""
    return find_secrets(corpus(spark, folder))
