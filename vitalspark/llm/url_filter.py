"""Judging URLs by site rules and, where none fits, by boosted trees over their spelling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.common import let, materialize
from vitalspark.llm.trees import holds, tree_paths

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Labelled URLs to learn from, at most: those with the smallest hashes.
MAX_TRAINING_ROWS = 20_000

#: Parts of host names that mark unwanted sites, by the kinds of site that web blocklists usually hold.
UNWANTED_SITES = {
    "gambling": "bet bets betting bingo blackjack bookmaker casino casinos gambling jackpot poker roulette slots "
                "apuestas sportwetten tragaperras wetten",
    "adult": "adult camgirls escort escorts erotic erotica hentai nudes porn porno sexcam xxx erotik erotique erotico",
    "medicine sales": "cialis pills steroids tramadol viagra xanax potenzmittel",
    "advertising": "ads adserver adverts clicktrack popads popunder publicidad publicite werbung",
    "spam and fraud": "linkfarm malware phishing scam scams spam spyware",
    "piracy": "keygen serialz torrent torrents warez",
}


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (a host and a path, like ``example.org/news/``) that fits, else null.

    A rule fits its host and all subdomains, where the path starts with the
    rule's path.
    """
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        site, slash, below = rule.partition("/")
        fits.append(F.when(((host == site) | host.endswith("." + site)) & path.startswith(slash + below), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def known_unwanted(url: Column, sites: dict[str, str] = UNWANTED_SITES) -> Column:
    """Whether a part of the host, between dots and hyphens, is one of the words of ``sites``.

    False says nothing about a site: it may be wanted, or unwanted under
    another name.
    """
    words = F.array(*[F.lit(w) for kind in sites.values() for w in kind.split()])
    return F.coalesce(F.arrays_overlap(F.split(host_of(url), r"[.\-]"), words), F.lit(False))


def _spelling(url: Column) -> Column:
    """Lexical features (array of double): lengths, depth, digit and hyphen ratio, entropy, parameters, labels."""

    def number(of: Column, characters: str) -> Column:
        return F.length(of) - F.length(F.translate(of, characters, ""))

    def of_host(host: Column) -> Column:
        n = F.nullif(F.length(host), F.lit(0))
        shares = F.transform(F.array_distinct(F.split(host, "")), lambda c: (F.length(host) - F.length(F.replace(host, c, F.lit("")))) / n)
        entropy = F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
        site = F.try_element_at(F.split(host, r"\."), F.lit(-3))
        return F.array(*[F.coalesce(x.cast("double"), F.lit(0.0)) for x in (
            F.length(url), F.length(host), F.length(site), number(path_of(url), "/"), number(url, "0123456789") / F.nullif(F.length(url), F.lit(0)),
            number(host, "-") / n, entropy, number(url, "=&"), number(host, "."))])

    return let(host_of(url), of_host)


def _suffix(url: Column) -> Column:
    return F.substring_index(host_of(url), ".", -1)


class UrlModel:
    """Boosted trees over a URL's spelling and its suffix's record, as one Spark column.

    ``found`` is the share of the unwanted URLs that the labels mark; the
    trees' likelihood of a label is divided by it.
    """

    def __init__(self, trees: list, suffixes: dict[str, float], usual: float | None, found: float = 1.0):
        self.trees, self.suffixes, self.usual, self.found = trees, suffixes, usual, found

    def _features(self, url: Column) -> Column:
        record = F.lit(self.usual)
        if self.suffixes:
            known = F.create_map(*[F.lit(x) for pair in self.suffixes.items() for x in pair])
            record = F.coalesce(F.try_element_at(known, _suffix(url)), record)
        return F.concat(_spelling(url), F.array(record))

    def score(self, url: Column) -> Column:
        """Likelihood (0 to 1) that a URL is unwanted, null if nothing was learned; a null URL counts as empty."""
        url = F.coalesce(url, F.lit(""))
        if not self.trees:
            return F.lit(self.usual).cast("double")

        def add(features: Column) -> Column:
            values, total = [features[i] for i in range(10)], F.lit(0.0)
            for weight, leaves in self.trees:
                leaf = F.lit(0.0)
                for conditions, value in leaves:
                    leaf = F.when(holds(conditions, values), weight * value).otherwise(leaf)
                total += leaf
            return F.least(F.lit(1.0), 1 / (1 + F.exp(-2 * total)) / self.found)

        return let(self._features(url), add)


def fit_urls(labelled: DataFrame, url: str = "url", label: str = "label", n_trees: int = 12, depth: int = 3, seed: int = 5) -> UrlModel:
    """Learn from distinct URLs labelled 1 (unwanted) or 0.

    At most ``MAX_TRAINING_ROWS`` are used.  Rows without URL or label are
    ignored.  With one class alone, or no row, the model is a constant.
    """
    rows = materialize(labelled.where(F.col(url).isNotNull() & F.col(label).isin(0, 1)).select(
        F.col(url).alias("url"), F.col(label).cast("double").alias("label")).distinct().orderBy(
        F.xxhash64("url"), "url", "label").limit(MAX_TRAINING_ROWS), "url-model")
    n, unwanted = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    usual = unwanted / n if n else 0.0
    if usual in (0.0, 1.0):
        return UrlModel([], {}, usual)
    # A suffix's record is drawn towards the usual share, the more the fewer URLs it has.
    found = rows.groupBy(_suffix(F.col("url")).alias("suffix")).agg(F.count("*").alias("n"), F.sum("label").alias("unwanted")).where("n >= 20")
    record = UrlModel([], {r.suffix: (r.unwanted + 20 * usual) / (r.n + 20) for r in found.orderBy("suffix").collect()}, usual)
    known = materialize(rows.select("label", record._features(F.col("url")).alias("features")), "url-model")
    boosted = GBTClassifier(maxIter=n_trees, maxDepth=depth, stepSize=0.3, seed=seed).fit(
        known.select("label", array_to_vector("features").alias("features")))
    return UrlModel(tree_paths(boosted), record.suffixes, usual)


def fit_known_unwanted(urls: DataFrame, known: Column, url: str = "url") -> UrlModel:
    """Learn from URLs of which ``known`` marks some unwanted ones, while any other may be wanted or not.

    The trees learn how likely a URL is to be marked.  Among unwanted URLs
    that likelihood is the share that is marked, taken from the marked ones
    (Elkan and Noto, 2008), so dividing by it gives the likelihood to be
    unwanted.  With no URL marked, nothing is learned and scores are null.
    """
    marked = urls.where(F.col(url).isNotNull()).select(F.col(url).alias("url"), known.cast("int").alias("label"))
    model = fit_urls(marked)
    if not model.usual:
        return UrlModel([], {}, None)
    found = marked.where("label = 1").agg(F.avg(model.score(F.col("url")))).first()[0]
    return UrlModel(model.trees, model.suffixes, model.usual, found)


def judge_urls(pages: DataFrame, model: UrlModel, allow: Sequence[str] = (), block: Sequence[str] = (), url: str = "url",
               threshold: float = 0.5) -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that decided (else null), ``score`` and ``verdict`` (allow or block).

    Null and odd URLs have an empty host and path and get the model's
    verdict.  A null score allows.  Input columns of these names are replaced.
    """
    u = F.col(url)
    rule = fitting_rule(host_of(u), path_of(u), [*allow, *block])
    added = {"host": host_of(u), "path": path_of(u), "rule": rule, "score": model.score(u)}
    judged = pages.select(*[c for c in pages.columns if c not in (*added, "verdict")], *[v.alias(k) for k, v in added.items()])
    by_rule = F.when(F.col("rule").isin(*block), "block").when(F.col("rule").isNotNull(), "allow")
    return judged.withColumn("verdict", F.coalesce(by_rule, F.when(F.col("score") >= threshold, "block").otherwise("allow")))
