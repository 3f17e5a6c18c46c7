"""Find secrets in every version of a text once, and keep the findings in a ledger.

Texts are addressed by the SHA-256 of their content. A scan looks only at contents that some
rule version has not seen, whatever paths they lie under, and adds what it finds to the
ledger; findings are then joined back to all paths. Everything is DataFrame code.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightscore.llm.quality import let
from flightscore.sources.exports import folder_exists


class Rule(NamedTuple):
    """`pattern` finds candidates from left to right without overlap; those whose capture
    `group` has fewer than `least` characters are dropped. A changed rule needs a new version."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int


#: From the header of a private key to its END line. Without one, the key ends with its last
#: line of base64; line ends may be written as escapes, and lines may be quoted or indented.
PRIVATE_KEY = (
    r"""-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]*+(?:-(?!----)[^-]*+)*+-{5,}END [A-Z ]*PRIVATE KEY-----"""
    r"""|(?:(?:[\s"'>#,|]|\\+[nrt])++(?:(?:Proc-Type|DEK-Info):[^\r\n\\]*+"""
    r"""|[A-Za-z0-9+/]{16,}+=*+|[A-Za-z0-9+/]*+=++|[A-Za-z0-9+/]++(?=[\x20\t"',]*+(?:[\r\n\\]|\z))))*+)"""
)

RULES = [
    Rule("assign", 1, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", 1, r"[0-9a-f]{16,}", 0, 16),
    Rule("private_key", 2, PRIVATE_KEY, 0, 1),
]

HITS = "array<struct<kind:string,version:int,nth:int,gap:int,chars:int,kept:boolean>>"
LEDGER = f"blob string, rules array<string>, hits {HITS}"


def blob_id(text: Column) -> Column:
    """The content address of a text; a null text counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def hits(text: Column, rule: Rule) -> Column:
    """Every match of a rule in order: the characters since the match before it, its own
    length, and whether it is long enough."""
    found = lambda group: F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group))
    return let(found(0), lambda whole: F.when(F.size(whole) > 0, let(
        F.struct(whole.alias("m"), found(rule.group).alias("v"), F.split(text, rule.pattern, -1).alias("g")),
        lambda x: F.transform(x["m"], lambda m, i: F.struct(
            F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"), i.alias("nth"), F.length(F.get(x["g"], i)).alias("gap"),
            F.length(m).alias("chars"), (F.length(F.get(x["v"], i)) >= rule.least).alias("kept"))))))


def scan(docs: DataFrame, ledger: DataFrame | None = None, rules: list[Rule] | None = None) -> DataFrame:
    """New ledger rows (blob, rules, hits) for contents of `docs` (text) that `ledger` lacks.

    Each content is looked at once, and only by rule versions that have not seen it. Append
    the result to the ledger. Copies collapse while they are gathered by content.
    """
    rules = RULES if rules is None else rules
    text = F.coalesce("text", F.lit(""))
    blobs = docs.select(blob_id(F.col("text")).alias("blob"), text.alias("text"))
    names = {f"{r.kind}/{r.version}": r for r in rules}
    wanted = F.array(*map(F.lit, names))
    if ledger is None:
        blobs = blobs.dropDuplicates(["blob"]).withColumn("rules", wanted)
    else:
        seen = ledger.select(F.col("blob").alias("_blob"), F.explode("rules").alias("_rule")).groupBy("_blob").agg(
            F.collect_set("_rule").alias("_seen"))
        blobs = (blobs.dropDuplicates(["blob"]).join(seen, F.col("blob") == F.col("_blob"), "left")
                 .withColumn("rules", F.array_except(wanted, F.coalesce("_seen", F.array().cast("array<string>"))))
                 .filter(F.size("rules") > 0))
    each = [F.when(F.array_contains("rules", name), hits(F.col("text"), r)) for name, r in names.items()]
    none = F.array().cast(HITS)
    return blobs.select("blob", "rules", F.flatten(F.array(*[F.coalesce(x, none) for x in each])).alias("hits"))


def extended(docs: DataFrame, folder: str) -> DataFrame:
    """The ledger kept in `folder`, after a scan of the contents of `docs` that it lacked.

    Rows are only ever added. If a run stops halfway, the next one scans what is missing.
    """
    spark = docs.sparkSession
    earlier = spark.read.schema(LEDGER).parquet(folder) if folder_exists(spark, f"{folder}/*.parquet") else None
    scan(docs, earlier).write.mode("append").parquet(folder)
    return spark.read.schema(LEDGER).parquet(folder)


def findings(ledger: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """One row per secret: blob, kind, start and end in code points, end exclusive.

    What older versions of the rules found stays in the ledger but does not count.
    """
    current = [f"{r.kind}/{r.version}" for r in (RULES if rules is None else rules)]
    before = Window.partitionBy("blob", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    return (ledger.select("blob", F.inline("hits")).filter(F.concat_ws("/", "kind", "version").isin(current))
            .withColumn("start", F.coalesce(F.sum(F.col("gap") + F.col("chars")).over(before), F.lit(0)) + F.col("gap"))
            .filter("kept").select("blob", "kind", "start", (F.col("start") + F.col("chars")).alias("end")))


def by_path(docs: DataFrame, found: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """All columns of `docs` and `secrets`: the findings of each row's text in order of start,
    then of the rules, as an array of (start, place, kind, end); empty where there are none. A
    column of that name in `docs` is replaced."""
    kinds = [r.kind for r in (RULES if rules is None else rules)]
    place = F.array_position(F.array(*map(F.lit, kinds)), F.col("kind")).cast("int")
    spans = found.groupBy(F.col("blob").alias("_blob")).agg(
        F.sort_array(F.collect_list(F.struct("start", place.alias("place"), "kind", "end"))).alias("_spans"))
    none = F.array().cast("array<struct<start:bigint,place:int,kind:string,end:bigint>>")

    # Contents that more than one row in 1,000 holds, so fewer than 1,000. Their rows are dealt
    # over all partitions, and their spans are sent to each.
    rows = docs.drop("secrets").withColumn("_id", blob_id(F.col("text")))
    frequent = F.broadcast(rows.groupBy(F.col("_id").alias("_many")).count().filter(F.col("count") > docs.count() / 1000).select("_many"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    deal = F.when(F.col("_many").isNotNull(), F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(parts))).otherwise(0)
    rows = rows.join(frequent, F.col("_id") == F.col("_many"), "left").withColumn("_deal", deal.cast("int"))
    last = F.when(F.col("_many").isNotNull(), parts - 1).otherwise(0)
    spans = spans.join(frequent, F.col("_blob") == F.col("_many"), "left").select(
        "_blob", "_spans", F.explode(F.sequence(F.lit(0), last)).alias("_part"))
    return (rows.join(spans, (F.col("_id") == F.col("_blob")) & (F.col("_deal") == F.col("_part")), "left")
            .select(*[c for c in docs.columns if c != "secrets"], F.coalesce("_spans", none).alias("secrets")))


def redacted(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """The text with every span of `secrets` replaced; overlapping spans become one mark."""
    step = lambda done, s: F.when(s["end"] <= done["at"], done).otherwise(F.struct(
        s["end"].alias("at"),
        F.when(s["start"] < done["at"], done["text"]).otherwise(
            F.concat(done["text"], F.substring(text, done["at"].cast("int") + 1, (s["start"] - done["at"]).cast("int")),
                     F.lit(mark))).alias("text")))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))
    rest = lambda done: F.concat(done["text"], F.substring(text, done["at"].cast("int") + 1, F.length(text)))
    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, step, rest)).otherwise(text)
