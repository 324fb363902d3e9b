"""Find secrets in versioned texts, scanning each distinct text once per rule version.

The ledger is a folder with two Parquet tables: ``scans`` names every pair of
text hash and rule version already scanned, ``findings`` holds what was found.
A scan reads only texts with a pair that is not in the ledger, and joins the
findings back to every path and version at which a text occurs.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.tables import stored


@dataclass(frozen=True)
class Rule:
    """A pattern and the group that must reach ``min_length`` for a match to count."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        told = f"{self.kind}\n{self.pattern}\n{self.group}\n{self.min_length}"
        return hashlib.sha256(told.encode()).hexdigest()[:16]


#: Assigned credentials, cloud access keys and long hexadecimal strings, then heads of
#: private keys, bearer tokens, logins inside addresses and signed web tokens.  A short value
#: after a credential's name still ends the match, so its length is tested afterwards.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ ){0,2}PRIVATE KEY-----"),
    Rule("bearer", r"(?i:bearer)\x20+([A-Za-z0-9._~+/=-]+)", 1, 20),
    Rule("login", r"://[^\x20\x09-\x0D/:@]+:([^\x20\x09-\x0D/@]+)@", 1, 3),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
SCANS = "blob string, rule string"
FINDINGS = "blob string, rule string, start int, end int"


def _spans(text: Column, rule: Rule) -> Column:
    """Code point spans of the rule's matches, from the lengths of matches and what lies between."""
    pattern = F.lit(rule.pattern)
    steps = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.char_length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.char_length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.char_length)
        .alias("value"))
    none = F.array().cast("array<struct<rule:string,start:int,end:int>>")

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        end = start + F.coalesce(step["size"], F.lit(0))
        span = F.struct(F.lit(rule.version).alias("rule"), start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(
            step["value"] >= rule.min_length, F.concat(state["spans"], F.array(span)))
            .otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), add,
                        lambda state: state["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


class SecretLedger:
    """A ledger kept in ``folder``, which every executor must be able to reach."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        for name, schema in (("scans", SCANS), ("findings", FINDINGS)):
            spark.createDataFrame([], schema).write.mode("append").parquet(f"{self.folder}/{name}")

    def table(self, name: str) -> DataFrame:
        schema = {"scans": SCANS, "findings": FINDINGS}[name]
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}").distinct()

    def scan(self, files: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
        """Scan ``files`` (path, text; one row per version) and return findings for every row.

        The result has path, blob (the text's SHA-256) and findings, an array of
        kind, start and end in code points, by start and then in the order of
        ``rules``; it is empty where nothing was found.  Null texts are empty,
        null paths stay, repeated rows give repeated results.  Findings are
        written before the scans that vouch for them, so a run that was cut off
        is repeated and nothing is missed.
        """
        text = F.coalesce("text", F.lit(""))
        hashed = files.select("path", text.alias("text"), F.sha2(text, 256).alias("blob"))
        paths = stored(hashed.select("path", "blob"), "blob-paths")
        versions = F.array(*(F.lit(r.version) for r in rules))
        unseen = stored(
            paths.groupBy("blob").agg(F.min("path").alias("_path"))
            .select("blob", "_path", F.explode(versions).alias("rule"))
            .join(self.table("scans"), ["blob", "rule"], "left_anti")
            .groupBy("blob", "_path").agg(F.collect_set("rule").alias("_rules"))
            .withColumnRenamed("blob", "_blob"), "unseen-blobs")
        texts = hashed.join(unseen, (F.col("blob") == F.col("_blob"))
                            & F.col("path").eqNullSafe(F.col("_path")))
        spans = F.concat(*(F.when(F.array_contains("_rules", r.version), _spans(F.col("text"), r))
                           .otherwise(F.array().cast("array<struct<rule:string,start:int,end:int>>"))
                           for r in rules))
        texts.select("blob", F.inline(spans)).distinct().write.mode("append").parquet(
            f"{self.folder}/findings")
        unseen.select(F.col("_blob").alias("blob"), F.explode("_rules").alias("rule")) \
            .write.mode("append").parquet(f"{self.folder}/scans")
        rank = F.array_position(versions, F.col("rule"))
        kind = F.get(F.array(*(F.lit(r.kind) for r in rules)), (rank - 1).cast("int"))
        per_blob = stored(self.table("findings").where(rank > 0).groupBy("blob").agg(F.sort_array(
            F.collect_list(F.struct("start", rank.alias("rank"), kind.alias("kind"), "end")))
            .alias("found")), "blob-findings")
        found = F.coalesce("found", F.array().cast(per_blob.schema["found"].dataType))
        return paths.join(per_blob, "blob", "left").select("path", "blob", F.transform(
            found, lambda x: F.struct(x["kind"], x["start"], x["end"])).alias("findings"))
