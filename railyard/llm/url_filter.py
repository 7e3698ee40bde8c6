"""URL filter: host and path rules decide where one fits, and a logistic
regression on hashed character n-grams of host and path decides the rest.

The URLs that the rules decide are the labelled table the model learns from.
At most about `max_labelled` distinct ones are used, chosen by their hash, so
training stays small however many URLs there are.

Defined cases: a URL that is null or has no "://" has an empty host and path,
fits no rule and is judged by the model; if no URL is labelled, or all labels
agree, the rest gets the default verdict or that label; repeated rows are
judged alike."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.llm.text import staged

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, below a path prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    Rule(ALLOW, "org"), Rule(BLOCK, "example.org", "/es/"), Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"), Rule(BLOCK, "com", "/de/"),
)
GRAMS = (3, 4)
FEATURES = 1 << 16
MAX_LABELLED = 20_000


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.regexp_extract(F.coalesce(url, F.lit("")), parts, 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.regexp_extract(F.coalesce(url, F.lit("")), parts, 2)


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as struct<rule, verdict>, else null.  Rules
    are tried one after another: meant for a short list."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: (len(r.text), len(r.host), r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found if rules else F.lit(None).cast("struct<rule:string,verdict:string>")


def _grams(part: Column, mark: str) -> Column:
    """Character n-grams of one part, marked with the part they come from."""
    closed = F.concat(F.lit("^"), part, F.lit("$"))
    of = lambda n: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(closed) - (n - 1), F.lit(1))), lambda i: F.concat(F.lit(mark), F.substring(closed, i, F.lit(n)))
    )
    return F.concat(*[of(n) for n in GRAMS])


def with_features(urls: DataFrame) -> DataFrame:
    """Add hashed n-gram counts of the columns host and path."""
    tokens = urls.withColumn("grams", F.concat(_grams(F.col("host"), "h"), _grams(F.col("path"), "p")))
    return HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES).transform(tokens).drop("grams")


def labelled_urls(urls: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Distinct labelled (host, path, verdict), about max_labelled at most.

    They are chosen by hash before copies are removed, so a URL that fills a
    third of the table costs no more than any other."""
    labelled = urls.where("verdict is not null").select("host", "path", "verdict")
    distinct = labelled.agg(F.approx_count_distinct(F.struct("host", "path"))).first()[0]
    share = min(1.0, max_labelled / max(distinct, 1))
    place = F.pmod(F.xxhash64("host", "path"), F.lit(1_000_000))
    return labelled.where(place < int(share * 1_000_000)).distinct()


def train(labelled: DataFrame) -> object | str | None:
    """A fitted model that gives the probability of `allow`; the only label if
    there is no other; None without labels."""
    table = staged(labelled, "labelled-urls").coalesce(4)
    labels = [r[0] for r in table.select("verdict").distinct().collect()]
    if len(labels) < 2:
        return labels[0] if labels else None
    rows = with_features(table).withColumn("label", (F.col("verdict") == ALLOW).cast("double"))
    return LogisticRegression(maxIter=30, regParam=1e-3).fit(rows)


def filter_urls(
    pages: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "page_id", url: str = "url", default: str = ALLOW,
    max_labelled: int = MAX_LABELLED,
) -> DataFrame:
    """Judge every row: key, host, path, the rule that fits or null, the
    verdict, and the model's probability of `allow` where it decided."""
    host, path = split_url(F.col(url))
    urls = pages.select(key, host.alias("host"), path.alias("path"))
    urls = urls.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    urls = urls.select(key, "host", "path", "fit.rule", "fit.verdict")
    model = train(labelled_urls(urls, max_labelled))
    if model is None or isinstance(model, str):
        return urls.select(
            key, "host", "path", "rule", F.coalesce("verdict", F.lit(model or default)).alias("verdict"),
            F.lit(None).cast("double").alias("p_allow"),
        )
    scored = model.transform(with_features(urls))
    p_allow = F.when(F.col("verdict").isNull(), vector_to_array("probability")[1])
    guess = F.when(p_allow >= 0.5, ALLOW).otherwise(BLOCK)
    return scored.select(key, "host", "path", "rule", F.coalesce("verdict", guess).alias("verdict"), p_allow.alias("p_allow"))
