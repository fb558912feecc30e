"""Find credentials in texts, and drop false findings with a random forest.

Candidates are long unbroken strings that hold a digit or a provider's prefix, and all
values assigned to a credential word, whatever their length and symbols.  The forest
judges each by its length, how unusual its characters follow each other, how much of it
common words cover, the place it was found in, and the words beside it.  The common words and
the usual order of characters are learned from the texts themselves.  First labels come from what
the forest doesn't see.  Everything runs as column expressions and Spark ML.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsight.session import stored
from rigsight.sources.tables import read_table

_BODY = "[A-Za-z0-9+/_-]"
#: Prefixes that providers give to their access keys.
PROVIDER_KEY = r"AKIA[A-Z0-9]{16}|ASIA[A-Z0-9]{16}|ghp_[A-Za-z0-9]{36}|xox[abp]-[A-Za-z0-9-]{10,80}|sk_live_[A-Za-z0-9]{16,80}"
#: Words that announce a credential.
CREDENTIAL_WORDS = ["password", "passwd", "pwd", "token", "secret", "apikey", "api_key", "access_key", "credential", "auth"]
_WORDS = "|".join(CREDENTIAL_WORDS)
#: What stands between text and an assigned value. Its length is bounded, as a lookbehind needs.
_ASSIGNMENT = rf"(?<=[=:>\s\"'`])(?<=(?i:{_WORDS})[\"'`\]]?\s{{0,12}}(?:=|:|:=|=>|==|===)\s{{0,4}}[\"'`]?)"
#: A value in quotes goes to the closing one; others end at white space, without the punctuation before it.
_QUOTED = "|".join(rf"(?<={quote})(?:\\.|[^{quote}\\\n])++(?={quote})" for quote in "\"'`")
_VALUE_END = r"&\w{1,40}=|[.,;:)\]}>\"'`]{1,9}(?:\s|$)|[\"'`][,;:)\]}>]"
_ASSIGNED = rf"{_ASSIGNMENT}(?:{_QUOTED}|(?![=>\"'`])(?:(?!{_VALUE_END})\S)++)"
#: Possessive repeats keep the scan linear on unbroken strings of any length.
CANDIDATE = rf"(?:{_ASSIGNED}|(?<!{_BODY})(?:(?:{PROVIDER_KEY})|(?=[A-Za-z+/_-]*+\d){_BODY}{{16,}}+={{0,2}})(?!{_BODY}))"
#: A word belongs to the corpus's dictionary from this share of all its words, and this number, on; so it holds a million words at most.
COMMON_SHARE, COMMON_COUNT = 1e-6, 3
#: Contexts from which on a string counts as public.
RECURRING = 5
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
#: Parts of a path or source name that hold made-up credentials.
SAMPLE_PLACES = r"(?i)test|example|sample|mock|fixture|doc|tutorial"
CONTEXT = 40
FEATURES = ["length", "surprise", "changes", "digit_share", "upper_share", "letter_repeats", "word_share", "sample_place",
            "credential_near", "credential_gap", "after_credential_word", "words_beside"]
#: Words between a credential word and a string from which on the two have nothing to do with each other.
FAR = 9
#: Labelled findings that the forest learns from, about, chosen by a hash.
LEARNED_FINDINGS = 50_000
TREES, DEPTH, SEED = 30, 6, 17


def _share(text: Column, pattern: str) -> Column:
    return 1 - F.length(F.regexp_replace(text, pattern, "")) / F.greatest(F.length(text), F.lit(1))


def common_words(docs: DataFrame) -> DataFrame:
    """The corpus's dictionary: every common word in lower case, with the number of times it occurs."""
    words = docs.select(F.explode(F.split(F.lower(F.col("text").cast("string")), "[^a-z]+")).alias("word")).where(F.length("word") > 2)
    counts = stored(words.groupBy("word").agg(F.count("*").alias("times")).where(F.col("times") >= COMMON_COUNT), "words")
    least = (counts.agg(F.sum("times")).first()[0] or 0) * COMMON_SHARE
    return counts.where(F.col("times") >= least)


def transition_costs(words: DataFrame) -> list[float]:
    """Bits that each step from one letter to the next costs in common words, as a square table by rows.

    Row and column 0 stand for the start and end of a word, and for whatever is no letter.
    """
    size = len(_LETTERS) + 1
    steps = words.select("times", _codes(F.concat(F.lit(" "), F.col("word"), F.lit(" "))).alias("codes")).select(
        "times", F.explode(_steps(F.col("codes"))).alias("step"))
    times = {r.step: r.times for r in steps.groupBy("step").agg(F.sum("times").alias("times")).collect()}  # 27 x 27 at most
    table = [[times.get(row * size + column, 0) + 1 for column in range(size)] for row in range(size)]
    return [math.log2(sum(row) / count) for row in table for count in row]


def _codes(text: Column) -> Column:
    return F.transform(F.split(F.lower(text), ""), lambda letter: F.when(letter == "", 0).otherwise(F.instr(F.lit(_LETTERS), letter)))


def _steps(codes: Column) -> Column:
    both = F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes)), lambda a, b: a * (len(_LETTERS) + 1) + b)
    return F.when(F.size(codes) > 1, both).otherwise(F.array().cast("array<int>"))


def _word_shares(candidates: DataFrame, words: DataFrame) -> DataFrame:
    """Per different candidate (by ``key``), the share of its characters that lie in common words."""
    parts = F.regexp_extract_all(F.regexp_replace("candidate", "([a-z])([A-Z])", "$1 $2"), F.lit("([A-Za-z]{3,})"), F.lit(1))
    found = candidates.groupBy("key").agg(F.first("candidate").alias("candidate")).select(
        "key", F.length("candidate").alias("size"), F.explode(parts).alias("part")).withColumn("word", F.lower("part"))
    return found.join(words.select("word"), "word").groupBy("key").agg((F.sum(F.length("word")) / F.first("size")).alias("word_share"))


def find_candidates(docs: DataFrame, place: str | None = None) -> DataFrame:
    """Every candidate of each text: doc_id, at (its order in the text), candidate, before, after, and the features.

    ``place`` names a column with the path or source of a text.  Null texts have no candidates.  The words and
    letters of all ``docs`` are counted first.
    """
    words = common_words(docs)
    costs = F.split(F.lit(",".join(map(str, transition_costs(words)))), ",").cast("array<double>")
    text = F.col("text").cast("string")
    found = docs.where(text.rlike(rf"{_BODY}{{16}}|(?i:{_WORDS})")).select(
        F.col("doc_id"), (F.col(place).cast("string") if place else F.lit(None).cast("string")).alias("place"),
        F.regexp_extract_all(text, F.lit(f"({CANDIDATE})"), F.lit(1)).alias("found"), text.alias("text")).where(F.size("found") > 0)
    beside = F.transform(F.split("text", CANDIDATE), lambda gap: F.struct(
        F.substring(gap, 1, CONTEXT).alias("head"), F.right(gap, F.lit(CONTEXT)).alias("tail")))
    rows = found.select("doc_id", "place", "found", beside.alias("gaps")).select(
        "doc_id", "place", "gaps", F.posexplode("found").alias("at", "candidate")).select(
        "doc_id", "place", "at", "candidate", F.get("gaps", F.col("at")).getField("tail").alias("before"),
        F.get("gaps", F.col("at") + 1).getField("head").alias("after"))
    candidate, before = F.col("candidate"), F.lower("before")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(candidate, "[a-z]+", "a"), "[A-Z]+", "A"), r"\d+", "0")
    rows = stored(rows.withColumn("key", F.xxhash64("candidate")), "candidates")  # the search is the costly part
    spent = F.aggregate(_steps(_codes(candidate)), F.lit(0.0), lambda total, step: total + F.get(costs, step))
    return rows.join(_word_shares(rows, words), "key", "left").select(
        "doc_id", "place", "at", "candidate", "before", "after",
        F.least(F.length(candidate), F.lit(128)).alias("length"),
        (F.length(kinds) / F.length(candidate)).alias("changes"),
        _share(candidate, "[0-9]").alias("digit_share"),
        _share(candidate, "[A-Z]").alias("upper_share"),
        _share(candidate, r"(.)(?=\1)").alias("letter_repeats"),
        F.coalesce("word_share", F.lit(0.0)).alias("word_share"),
        (spent / F.length(candidate)).alias("surprise"),
        F.coalesce(F.col("place").rlike(SAMPLE_PLACES), F.lit(False)).cast("int").alias("sample_place"),
        before.rlike(rf"(?:{_WORDS})\W{{0,21}}$").cast("int").alias("after_credential_word"),
        before.rlike(_WORDS).cast("int").alias("credential_near"),
        F.when(before.rlike(_WORDS), F.size(F.regexp_extract_all(F.regexp_extract(before, rf"(?s)(?:{_WORDS})(?!.*(?:{_WORDS}))(.*)$", 1), F.lit(r"(\w+)"), F.lit(1))))
        .otherwise(FAR).alias("credential_gap"),
        before.rlike(r"[=:]>?\s{0,4}[\"'`]?$").cast("int").alias("assigned"),
        before.rlike("[\"'`]$").cast("int").alias("quoted"),
        candidate.rlike(f"^(?:{PROVIDER_KEY})$").cast("int").alias("provider_prefix"),
        (F.size(F.regexp_extract_all(F.concat_ws(" ", before, F.lower("after")), F.lit(r"(\p{L}{2,})"), F.lit(1))) / 12).alias("words_beside"),
    )


def seed_labels(findings: DataFrame) -> DataFrame:
    """First labels for findings that nobody has reviewed, from evidence that the forest doesn't see.

    A string that recurs in ``RECURRING`` different contexts is public, so it counts as false (0); copies of a text
    are one context.  Of the others, a provider's key or a value assigned to a credential word counts as a secret (1),
    except in a place for samples.  Digits alone, and strings far from any credential word, count as false.  The rest
    stays unlabelled.
    """
    keyed = findings.withColumn("_key", F.xxhash64("candidate"))
    public = keyed.select("_key", F.xxhash64("before", "after").alias("context")).distinct().groupBy("_key").agg(
        F.count("*").alias("contexts")).where(F.col("contexts") >= RECURRING).select("_key", F.lit(True).alias("_public"))
    secret = (F.col("provider_prefix") == 1) | ((F.col("after_credential_word") == 1) & (F.col("assigned") == 1))
    false = F.col("candidate").rlike(r"^[\d/_+-]+$") | ((F.col("credential_near") == 0) & (F.col("assigned") == 0))
    return keyed.join(public, "_key", "left").withColumn(
        "label", F.when(F.col("_public"), 0).when(secret & (F.col("sample_place") == 0), 1).when(false | secret, 0)).drop("_key", "_public")


def judge_findings(findings: DataFrame, labelled: DataFrame, limit: int = LEARNED_FINDINGS) -> DataFrame:
    """Add score (chance of a real secret) and is_secret to findings.

    ``labelled`` has the features and a column label (1 secret, 0 false, null unknown); about
    ``limit`` of its rows train the forest.  With labels of one kind only, or none, there is nothing
    to tell apart: every finding then gets that label, or stays a secret.
    """
    rows = labelled.where("label IN (0, 1)").select(
        *FEATURES, F.col("label").cast("double").alias("label"), F.xxhash64("candidate", "before", "after").alias("draw"))
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(sizes) < 2:
        only = next(iter(sizes), 1.0)
        return findings.withColumn("score", F.lit(only)).withColumn("is_secret", F.lit(only == 1.0))
    share = min(1.0, limit / sum(sizes.values()))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    forest = RandomForestClassifier(labelCol="label", featuresCol="_features", probabilityCol="_chance", rawPredictionCol="_votes",
                                    predictionCol="_class", numTrees=TREES, maxDepth=DEPTH, seed=SEED)
    chosen = rows.where(F.pmod("draw", F.lit(1_000_000)) < int(share * 1_000_000)).orderBy("draw", *FEATURES)
    model = forest.fit(assembler.transform(chosen))
    return (
        model.transform(assembler.transform(findings)).withColumn("score", vector_to_array("_chance")[1])
        .withColumn("is_secret", F.col("score") >= 0.5).drop("_features", "_chance", "_votes", "_class")
    )


def secret_findings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates for credentials in all documents, each with the forest's verdict."""
    findings = stored(find_candidates(read_table(spark, tables_dir, "documents"), place="source"), "findings")
    return judge_findings(findings, seed_labels(findings)).select("doc_id", "at", "candidate", "score", "is_secret")
