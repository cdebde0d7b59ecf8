"""Incremental secret scanning with a ledger of content-addressed texts.

Every version of a document is a blob, named by the SHA-256 of its text. The
ledger remembers which rules, in which version, have been run on which blob
and what they found. A scan runs only the missing pairs: a text that was
seen before, under whatever path, is not read by a regular expression again,
and a changed rule runs alone. Findings are joined back to all paths that
hold the blob.

A null text counts as empty. Positions are code points, the end exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.llm import tables
from tagflow.llm.arrays import indexes, let

ENTRY = "struct<start:int,rank:int,end:int,kind:string>"


@dataclass(frozen=True)
class Rule:
    """One kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    ``hint`` is a cheap pattern that every text with a finding matches.
    Raise ``version`` with every change, so that known texts are scanned anew.
    """

    kind: str
    pattern: str
    least: int
    group: int = 0
    hint: str = ""
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2,
         hint=r"(?i:password|passwd|secret|token|api_?key)"),
    Rule("access", r"AKIA[A-Z0-9]+", 20, hint="AKIA[A-Z0-9]{16}"),
    Rule("hex", r"[0-9a-f]+", 24, hint="[0-9a-f]{24}"),
)
RULES = BASE_RULES + (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]*(?:-----END [A-Z ]*PRIVATE KEY-----)?", 1, hint="-----BEGIN "),
    Rule("forge", r"gh[pousr]_[A-Za-z0-9]+", 40, hint="gh[pousr]_"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 15, hint="xox[abprs]-"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30, hint=r"eyJ[A-Za-z0-9_-]+\.eyJ"),
)


def rule_findings(text: Column, rule: Rule, rank: int) -> Column:
    """Leftmost non-overlapping matches of one rule, as an array of ENTRY.

    Splitting at the pattern gives what lies between the matches, so running
    lengths of both give the positions.
    """
    pieces = F.struct(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("whole"),
                      F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("value"),
                      F.split(text, rule.pattern, -1).alias("between"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{ENTRY}>").alias("found"))

    def add(p: Column):
        def step(state: Column, i: Column) -> Column:
            begin = state["at"] + F.length(p["between"][i])
            end = begin + F.length(p["whole"][i])
            entry = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
            keep = F.length(p["value"][i]) >= rule.least
            return F.struct(end.alias("at"), F.when(keep, F.concat(state["found"], F.array(entry)))
                            .otherwise(state["found"]).alias("found"))
        return step

    found = let(pieces, lambda p: F.aggregate(indexes(F.size(p["whole"])), start, add(p), lambda s: s["found"]))
    return F.when(text.rlike(rule.hint or rule.pattern), found).otherwise(F.array().cast(f"array<{ENTRY}>"))


def blob_id(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


class SecretLedger:
    """The ledger kept at ``path``: one row per blob and scan, with the rules run and their findings."""

    SCHEMA = f"blob binary, rules array<string>, findings array<{ENTRY}>"

    def __init__(self, spark: SparkSession, path: str, rules: tuple[Rule, ...] = RULES):
        self.spark, self.path, self.rules = spark, path, rules

    def entries(self) -> DataFrame:
        """All rows so far; none before the first scan."""
        first = self.spark.createDataFrame([], self.SCHEMA)
        first.write.mode("append").parquet(self.path)
        return self.spark.read.schema(self.SCHEMA).parquet(self.path)

    def scan(self, versions: DataFrame, text: str = "text") -> None:
        """Run each rule on the blobs that it has not seen, and append the findings."""
        blobs = versions.select(blob_id(F.col(text)).alias("blob"), F.coalesce(F.col(text), F.lit("")).alias("body")).dropDuplicates(["blob"])
        known = self.entries().select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("done"))
        current = F.array(*[F.lit(r.name) for r in self.rules])
        todo = (blobs.join(known, "blob", "left")
                .withColumn("todo", F.array_except(current, F.coalesce("done", F.array().cast("array<string>"))))
                .where(F.size("todo") > 0))
        found = [F.when(F.array_contains("todo", r.name), rule_findings(F.col("body"), r, i)).otherwise(F.array().cast(f"array<{ENTRY}>"))
                 for i, r in enumerate(self.rules)]
        todo.select("blob", F.col("todo").alias("rules"), F.concat(*found).alias("findings")).write.mode("append").parquet(self.path)

    def attach(self, versions: DataFrame, text: str = "text", column: str = "findings") -> DataFrame:
        """``versions`` with the findings of the current rules, by position, for every path that holds a blob."""
        ranks = {r.kind: i for i, r in enumerate(self.rules)}
        current = F.array(*[F.lit(r.name) for r in self.rules])
        entries = self.entries().where((F.size("findings") > 0) & F.arrays_overlap("rules", current))
        one = entries.select("blob", F.explode("findings").alias("f")).where(F.col("f.kind").isin(*ranks))
        per_blob = one.groupBy(F.col("blob").alias("__blob")).agg(F.sort_array(F.collect_set("f")).alias(column))
        joined = versions.drop(column).withColumn("__id", blob_id(F.col(text))).join(per_blob, F.col("__id") == F.col("__blob"), "left")
        return joined.withColumn(column, F.coalesce(column, F.array().cast(f"array<{ENTRY}>"))).drop("__id", "__blob")


def joined_spans(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def redact(text: Column, findings: Column, mark: str = "[secret]") -> Column:
    """The text with every found span, overlapping ones together, replaced by ``mark``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, f: Column) -> Column:
        between = F.substring(text, state["at"] + 1, F.greatest(f["start"] - state["at"], F.lit(0)))
        out = F.when(f["start"] >= state["at"], F.concat(state["out"], between, F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], f["end"]).alias("at"), out.alias("out"))

    done = F.aggregate(findings, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(findings) > 0, done).otherwise(text)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document and list its secrets: counts per basic kind and all spans."""
    docs = tables.documents(spark, data_dir).select("doc_id", "text")
    ledger = SecretLedger(spark, f"{tables.Stages(spark, 'secrets').folder}/ledger")
    ledger.scan(docs)
    found = ledger.attach(docs).drop("text")
    kinds = [r.kind for r in BASE_RULES]
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")
    base = F.filter("findings", lambda f: f["kind"].isin(*kinds))
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in kinds],
                        F.sha2(joined_spans(base), 256).alias("base_sha256"), joined_spans(F.col("findings")).alias("spans"))
