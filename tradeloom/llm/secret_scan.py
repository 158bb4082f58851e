"""Secret scans with an incremental ledger.

Every version of every text is addressed by the SHA-256 of its content.  A ledger records which rule versions
have seen which content, so a run scans only unseen pairs, once per content however many paths hold it.
Findings are stored by content and joined back to all paths.  Everything is DataFrame functions.

The ledger is a folder with two Parquet tables: ``findings`` is written before ``scanned``, so a run that dies in
between is repeated by the next one, and repeated findings are removed on reading.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has at least ``min_chars`` characters.  A changed rule needs a new version."""

    kind: str
    version: int
    pattern: str
    group: int
    min_chars: int

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


# A private key reaches from its BEGIN line to its END line.  Where the END line is missing, it has the lines of key text that
# follow, after headers such as "Proc-Type: 4,ENCRYPTED"; line ends may be written as \\n, and a few quotes or signs may stand between lines.
_BETWEEN = r"(?:\\[nr]|[^A-Za-z0-9+/=\\-]){1,9}+"
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z0-9 ]*-----"
    rf"|(?:(?:{_BETWEEN}[A-Za-z-]+: [^\r\n\\]*+)*+(?:{_BETWEEN}[A-Za-z0-9+/=]{{24,}}+)++"
    rf"(?:{_BETWEEN}[A-Za-z0-9+/=]++(?![\r\n ]*+[^\r\n ]))?+)?+)")

RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", 1, r"[0-9a-f]+", 0, 32),
    Rule("private_key", 2, _PRIVATE_KEY, 0, 1),
)

FINDINGS = "blob binary, rule string, start int, end int"
SCANNED = "blob binary, rules array<string>"


def blob_id(text: Column) -> Column:
    """Content address of a text; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.range(0).select(F.from_json(F.lit("{}"), schema).alias("row")).select("row.*")


def _possible(rule: Rule) -> str:
    """A pattern that every accepted match fulfils and that fails fast elsewhere."""
    if rule.group == 0 and rule.pattern.endswith("+"):
        return f"{rule.pattern[:-1]}{{{rule.min_chars - rule.pattern.index('[')},}}"  # a fixed start, then one class
    return rule.pattern


def _matches(text: Column, rule: Rule) -> Column:
    """Matches in text order: characters up to each match's end since the previous one, its length and its group's.

    The pattern for the first also takes the rest of the text, so the search never starts over from there."""
    found = lambda pattern, group: F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    flags = "(?is)" if rule.pattern.startswith("(?i)") else "(?s)"
    zipped = F.arrays_zip(found(f"{flags}.*?(?:{rule.pattern.removeprefix('(?i)')}|\\z)", 0).alias("upto"),
                          found(rule.pattern, 0).alias("whole"), found(rule.pattern, rule.group).alias("value"))
    rows = F.transform(F.filter(zipped, lambda m: m["whole"].isNotNull()), lambda m: F.struct(
        F.lit(rule.name).alias("rule"), F.length(m["upto"]).alias("upto"), F.length(m["whole"]).alias("size"),
        (F.length(m["value"]) >= rule.min_chars).alias("long_enough")))
    return F.when(text.rlike(_possible(rule)), rows).otherwise(F.array().cast("array<struct<rule:string,upto:int,size:int,long_enough:boolean>>"))


def scan_new(texts: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, key: str = "doc_id") -> DataFrame:
    """Scan what the ledger in folder ``ledger`` has not seen, and return the rules' findings by content.

    ``texts`` has ``key`` and ``text``.  Returns ``blob``, ``rule``, ``start`` and ``end`` (code points, end exclusive)."""
    spark = texts.sparkSession
    names = F.array(*[F.lit(r.name) for r in rules])
    texts = texts.select(F.col(key).alias("key"), "text", blob_id(F.col("text")).alias("blob"))
    seen = (_read(spark, posixpath.join(ledger, "scanned"), SCANNED).select("blob", F.explode("rules").alias("rule"))
            .groupBy("blob").agg(F.collect_set("rule").alias("seen")))
    new = (texts.groupBy("blob").agg(F.min("key").alias("key")).join(seen, "blob", "left")
           .select("key", "blob", F.array_except(names, F.coalesce("seen", F.array().cast("array<string>"))).alias("rules"))
           .where(F.size("rules") > 0))
    # One row per content carries its text; equal rows would repeat it, and their findings are made distinct on reading.
    work = (texts.join(new.toDF("new_key", "new_blob", "rules"), F.expr("key <=> new_key and blob = new_blob"))
            .select("text", "blob", "rules"))
    none = F.array().cast("array<struct<rule:string,upto:int,size:int,long_enough:boolean>>")
    hits = F.concat(*[F.when(F.array_contains("rules", r.name), _matches(F.col("text"), r)).otherwise(none) for r in rules])
    in_order = Window.partitionBy("blob", "rule").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    found = (work.select("blob", F.posexplode(hits).alias("pos", "hit")).distinct().select("blob", "pos", "hit.*")
             .withColumn("end", F.sum("upto").over(in_order).cast("int")).where("long_enough")
             .select("blob", "rule", (F.col("end") - F.col("size")).alias("start"), "end"))
    found.write.mode("append").parquet(posixpath.join(ledger, "findings"))
    new.select("blob", "rules").write.mode("append").parquet(posixpath.join(ledger, "scanned"))
    return (_read(spark, posixpath.join(ledger, "findings"), FINDINGS)
            .where(F.col("rule").isin([r.name for r in rules])).distinct())


def secrets(texts: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, key: str = "doc_id", carry: Sequence[str] = ()) -> DataFrame:
    """``key``, the ``carry`` columns and ``spans`` for every row of ``texts``.

    ``spans`` holds structs (``start``, ``rank``, ``end``, ``kind``), sorted by start and then by the order of the rules.  Null and
    empty texts have none; rows with equal texts get equal spans."""
    found = scan_new(texts, ledger, rules, key)
    rank = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.name), F.lit(i))])
    spans = found.groupBy("blob").agg(F.sort_array(F.collect_list(F.struct(
        "start", rank[F.col("rule")].alias("rank"), "end", F.split_part("rule", F.lit("@"), F.lit(1)).alias("kind")))).alias("spans"))
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    rows = texts.select(F.struct(key, *carry).alias("row"), blob_id(F.col("text")).alias("blob"))
    return rows.join(spans, "blob", "left").select("row.*", F.coalesce("spans", empty).alias("spans"))


def redact(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """Replace the spans of a text by ``mask``; overlapping spans become one."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.when(fresh, F.concat(state["out"], between, F.lit(mask))).otherwise(state["out"]).alias("out"),
                        F.greatest(state["at"], span["end"]).alias("at"))

    done = F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)
