"""Secret scans over version histories, each content scanned once.

Every version of every path is addressed by the SHA-256 of its text (its blob). A ledger
records which blob was scanned with which version of which rule and what was found. A run
scans only the pairs missing from the ledger and joins the findings back to all paths.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A secret pattern. ``group`` must have ``min_chars`` characters, else the match is dropped.

    Raise ``version`` with every change, so that all blobs are scanned with the rule again.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


# Names of a credential followed by its value; access key ids; long hexadecimal strings.
# A run of one character class matches as a whole, so its least length can stand in the pattern.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

LEDGER_SCHEMA = "blob string, rule string, spans array<struct<start: bigint, end: bigint>>"


def addressed(versions: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys``, text and blob id of every version; NULL text counts as empty."""
    body = F.coalesce(F.col(text), F.lit(""))
    return versions.select(F.struct(*keys).alias("at"), body.alias("text"), F.sha2(body, 256).alias("blob"))


def _matches(rule: Rule) -> F.Column:
    """Lengths of the text before each match and of the match, and whether it counts."""
    pattern = F.lit(rule.pattern)
    # The text between matches and the matches alternate, so their lengths give all positions.
    found = F.arrays_zip(
        F.transform(F.split("text", rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), F.length).alias("chars"),
        F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.group)),
                    lambda x: F.length(x) >= rule.min_chars).alias("counts"))
    return F.when(F.col("text").rlike(rule.pattern), found)


def scan(versions: DataFrame, keys: list[str], text: str = "text", ledger: DataFrame | None = None,
         rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scans what the ledger lacks and returns the new ledger rows (``LEDGER_SCHEMA``).

    Append them to the ledger after each run. Pairs without findings are recorded too, with no spans.
    Spans are code point offsets, end exclusive.
    """
    at = addressed(versions, keys, text)
    wanted = at.groupBy("blob").agg(F.min("at").alias("at"))
    wanted = wanted.select("blob", "at", F.explode(F.array(*(F.lit(r.key) for r in rules))).alias("rule"))
    if ledger is not None:
        wanted = wanted.join(ledger.select("blob", "rule"), ["blob", "rule"], "left_anti")
    wanted = wanted.groupBy("blob", "at").agg(F.collect_set("rule").alias("rules"))
    texts = at.join(wanted, ["blob", "at"])
    found = F.array(*(F.when(F.array_contains("rules", r.key), F.struct(F.lit(r.key).alias("rule"), _matches(r).alias("found")))
                      for r in rules))
    # A version that is listed twice has been scanned twice; one result is enough.
    scanned = texts.select("blob", F.explode(found).alias("of")).filter("of is not null").select(
        "blob", "of.rule", "of.found").dropDuplicates(["blob", "rule"])
    single = scanned.select("blob", "rule", F.posexplode_outer("found").alias("pos", "match"))
    before = Window.partitionBy("blob", "rule").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("match.gap") + F.coalesce("match.chars", F.lit(0))).over(before)
    spans = single.select("blob", "rule", "match", end.alias("end")).withColumn(
        "span", F.when(F.col("match.counts"), F.struct((F.col("end") - F.col("match.chars")).alias("start"), "end")))
    return spans.groupBy("blob", "rule").agg(F.sort_array(F.collect_list("span")).alias("spans"))


def findings(versions: DataFrame, keys: list[str], ledger: DataFrame, text: str = "text",
             rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The current rules' findings for every version: one row per row of ``versions``.

    Returns the ``keys`` columns and ``found``, an array of (start, rank, end, kind) by start and then by
    the order of ``rules``. It is empty where nothing was found. Ledger rows that two runs both added count once.
    """
    def ranked(rank: int, kind: str) -> F.Column:
        return F.transform("spans", lambda s: F.struct(
            s.start.alias("start"), F.lit(rank).alias("rank"), s.end.alias("end"), F.lit(kind).alias("kind")))

    spans = [F.when(F.col("rule") == r.key, ranked(i, r.kind)) for i, r in enumerate(rules)]
    current = F.col("rule").isin([r.key for r in rules])
    by_blob = ledger.filter(current & (F.size("spans") > 0)).groupBy("blob").agg(
        F.sort_array(F.flatten(F.collect_set(F.coalesce(*spans)))).alias("found")).checkpoint()
    paths = addressed(versions, keys, text).select("at", "blob")
    return paths.join(by_blob, "blob", "left").select(
        "at.*", F.coalesce("found", F.expr("array()").cast(by_blob.schema["found"].dataType)).alias("found"))
