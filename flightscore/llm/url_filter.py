"""Block or allow web addresses by stated rules, and by rules mined from labelled addresses.

An address is described by at most eight tokens, one for each place: the last four labels of
its host, the first two directories, the file extension and the first query key. FP-growth
finds combinations of tokens that are common among labelled addresses and nearly always
unwanted. Each such rule is filed under its rarest token, so an address meets only the rules
filed under its own tokens.
"""

from __future__ import annotations


from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightscore.sources.storage import materialize

UNWANTED = "unwanted"
#: Labelled addresses that a rule must hold for, as a share and as a number, and how many of
#: the addresses with its tokens must be unwanted.
SUPPORT, LEAST_ADDRESSES, CONFIDENCE = 0.002, 10, 0.8
RULE = "tokens array<string>, confidence double, support double"


def host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, with A-Z in lower case; else empty."""
    found = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def tokens(url: Column) -> dict[str, Column]:
    """The token of each place, such as `host1=com`; null where the address has none."""
    labels = F.reverse(F.split(host(url), r"\."))
    folders = F.split(path(url), "/")
    values = {f"host{k}": F.get(labels, F.lit(k - 1)) for k in (1, 2, 3, 4)}
    # The first element is what stands before the first slash, the last one the file.
    values |= {f"dir{k}": F.when(F.size(folders) > k + 1, F.get(folders, F.lit(k))) for k in (1, 2)}
    values["type"] = F.regexp_extract(path(url), r"\.([A-Za-z0-9]+)$", 1)
    values["key"] = F.regexp_extract(url, r"^[^?#]*\?([^=&#]+)", 1)
    return {place: F.when(v != "", F.concat(F.lit(f"{place}="), v)) for place, v in values.items()}


def mine(labelled: DataFrame) -> DataFrame:
    """Rules from addresses with a judgement (`url`, `unwanted` boolean): tokens, confidence, support.

    Rows with a null in either column are left out; without any rows there are no rules. With
    eight places an address has 255 combinations of tokens, so there are fewer than
    255 / SUPPORT rules however many addresses are labelled.
    """
    spark = labelled.sparkSession
    known = labelled.filter("url is not null and unwanted is not null")
    items = F.array_compact(F.array(*tokens(F.col("url")).values(), F.when(F.col("unwanted"), F.lit(UNWANTED))))
    baskets = materialize(known.select(items.alias("items")))
    n = baskets.count()
    if n < LEAST_ADDRESSES:
        return spark.createDataFrame([], RULE)
    model = FPGrowth(minSupport=max(SUPPORT, LEAST_ADDRESSES / n), minConfidence=CONFIDENCE).fit(baskets)
    rules = model.associationRules.filter(F.col("consequent")[0] == UNWANTED)
    return materialize(rules.select(F.col("antecedent").alias("tokens"), "confidence", "support"))


def filed(rules: DataFrame, labelled: DataFrame) -> DataFrame:
    """The inverted index of `rules`: one row per `token`, with the rules whose rarest token it is.

    A rule is left out where one with fewer of its tokens stands beside it.
    """
    common = (labelled.select(F.explode(F.array_compact(F.array(*tokens(F.col("url")).values()))).alias("token"))
              .groupBy("token").count())
    listed = rules.select(F.explode("tokens").alias("token"), F.struct("confidence", "tokens").alias("rule"))
    rarest = listed.join(common, "token").groupBy("rule").agg(F.min_by("token", F.struct("count", "token")).alias("token"))
    within = lambda a, b: (F.size(a["tokens"]) < F.size(b["tokens"])) & (F.size(F.array_except(a["tokens"], b["tokens"])) == 0)
    return (rarest.groupBy("token").agg(F.collect_list("rule").alias("_all"))
            .select("token", F.filter("_all", lambda r: ~F.exists("_all", lambda other: within(other, r))).alias("rules")))


def stated(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest of `rules` (verdict, host, path) that fits, as a struct of rule and verdict; else null.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    fits = lambda name, start: ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
    return F.coalesce(*[F.when(fits(name, start), F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")))
                        for verdict, name, start in sorted(rules, key=lambda r: -len(r[1] + r[2]))])


def judge(pages: DataFrame, rules: list[tuple[str, str, str]], index: DataFrame) -> DataFrame:
    """Add host, path, rule, verdict, mined_rule and confidence to a table with a column `url`.

    A stated rule decides if one fits. Otherwise the address is blocked if a mined rule holds
    for it, and the surest of them is named; all other addresses, null and empty ones
    included, are allowed. Columns of `pages` with one of the new names are replaced.
    """
    new = ["host", "path", "rule", "verdict", "mined_rule", "confidence"]
    places = tokens(F.col("url"))
    known = F.array_compact(F.array(*[F.col(f"_{p}") for p in places]))
    rows = pages.drop(*new).select("*", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"),
                                   *[t.alias(f"_{p}") for p, t in places.items()])
    for place in places:
        # One row per token, so no address is repeated. The number of rules is bounded, see `mine`.
        own = index.filter(F.col("token").startswith(f"{place}=")).select(F.col("token").alias(f"_{place}"), F.col("rules").alias(f"_{place}_rules"))
        rows = rows.join(F.broadcast(own), f"_{place}", "left")
    near = F.flatten(F.array_compact(F.array(*[F.col(f"_{p}_rules") for p in places])))
    holds = F.filter("_near", lambda r: F.size(F.array_except(r["tokens"], F.col("_known"))) == 0)
    rows = rows.withColumn("_near", near).withColumn("_known", known).withColumn("_mined", F.array_max(holds))
    rows = rows.withColumn("_stated", stated(F.col("host"), F.col("path"), rules))
    mined = F.when(F.col("_stated").isNull(), F.col("_mined"))
    return rows.select(
        *[c for c in pages.columns if c not in new], "host", "path", F.col("_stated.rule").alias("rule"),
        F.coalesce("_stated.verdict", F.when(F.col("_mined").isNotNull(), "block"), F.lit("allow")).alias("verdict"),
        F.array_join(mined["tokens"], " ").alias("mined_rule"), mined["confidence"].alias("confidence"))
