"""Filter web addresses by rules and, where none fits, by a model of their spelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinledger.llm.boosting import boosted_scores, sample
from twinledger.llm.columns import put_back, set_aside

#: Labelled addresses that the model learns from, at most.
TRAINING_ROWS = 20_000
#: Verdict and the host and path that it is for, with all subdomains and deeper paths.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"),
         ("allow", "org/fr/"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty without a ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The verdict and text of the longest fitting rule, or null."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))
                       ).otherwise(found)
    return found


def _features(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add ``features`` of the spelling of ``url``; ``suffixes`` has the share blocked by suffix."""
    url = F.coalesce("url", F.lit(""))
    letters = F.split(url, "")
    n = F.greatest(F.length(url), F.lit(1)).cast("double")
    entropy = F.aggregate(
        F.array_distinct(letters), F.lit(0.0),
        lambda total, x: total - F.size(F.filter(letters, lambda y: y == x)) / n
        * F.log(F.size(F.filter(letters, lambda y: y == x)) / n))
    return urls.join(suffixes, "suffix", "left").withColumn("features", F.array(
        n, F.length("host").cast("double"), F.regexp_count("path", F.lit("/")).cast("double"),
        F.regexp_count("host", F.lit("[.]")).cast("double"), F.regexp_count(url, F.lit("[0-9]")) / n,
        F.regexp_count(url, F.lit("-")).cast("double"), entropy,
        F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double"),
        F.coalesce("blocked", F.lit(0.5)), F.coalesce(F.log1p("seen"), F.lit(0.0)))).drop("blocked", "seen")


def judged(urls: DataFrame, key: str, rules=RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``score`` to rows with a ``url``.

    The longest rule that fits decides. The addresses that rules decide are also the labelled ones
    from which the model learns, at most about TRAINING_ROWS of them, chosen by a hash of ``key``.
    It decides the rest: ``block`` where its score is 0.5 or more. A null address has an empty host
    and path and is judged as an empty one. Repeated rows are judged alike. Own columns with the names
    of the new ones are replaced, all others stay as they are.
    """
    columns, used = urls.columns, (key, "url")
    host, path = host_and_path(F.col("url"))
    urls = set_aside(urls, *used).withColumn("host", host).withColumn("path", path)
    urls = urls.withColumn("suffix", F.concat_ws(
        "/", F.substring_index("host", ".", -1), F.regexp_extract("path", "^/([a-z]{2})/", 1)))
    found = urls.withColumn("_found", longest_rule(F.col("host"), F.col("path"), rules))
    train = sample(found.where("_found is not null"), key, TRAINING_ROWS).select(
        key, "url", "host", "path", "suffix",
        (F.col("_found.verdict") == "block").cast("int").alias("label")).persist()
    suffixes = train.groupBy("suffix").agg(
        ((F.sum("label") + 1) / (F.count("*") + 2)).alias("blocked"), F.count("*").alias("seen"))
    model = boosted_scores(_features(train, suffixes))
    out = model(_features(found, suffixes))
    train.unpersist()
    out = out.withColumn("rule", F.col("_found.rule")).withColumn("verdict", F.coalesce(
        F.col("_found.verdict"), F.when(F.col("score") >= 0.5, "block").otherwise("allow")))
    return put_back(out, columns, used, "host", "path", "rule", "verdict", "score")


def page_verdicts(spark, sf_dir: str) -> DataFrame:
    """Verdicts on the addresses of the whole ``pages`` table."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judged(pages, "page_id").select("page_id", "host", "path", "rule", "verdict", "score")
