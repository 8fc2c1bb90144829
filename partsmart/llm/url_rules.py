"""Allowing and blocking pages by their address.

A rule is a regular expression over host and path.  Running every rule on
every address would cost their product, so each rule is filed under one word
that any matching address must contain: the one found in the fewest addresses.
An address looks up its own words, and only the rules found there run.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsmart.llm.store import table

#: Words end at any ASCII character other than a letter or digit.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


class Rule(NamedTuple):
    """A pattern over host and path, and words that every match contains whole.

    A rule without such words is tried on every address.  The rule with the
    highest rank wins, then the longest name.
    """

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    rank: int = 0


def site_rule(verdict: str, host: str, path: str) -> Rule:
    """Rule for a host with its subdomains, and the paths that start with ``path``."""
    words = re.split(BETWEEN_WORDS, host) + re.split(BETWEEN_WORDS, path)[:-1]  # the last word of a path may go on
    pattern = rf"^(?:[^/]*\.)?\Q{host}{path}\E"
    return Rule(host + path, verdict, pattern, tuple(dict.fromkeys(w for w in words if w)), rank=1)


SITE_RULES = (
    site_rule("block", "net", "/"),
    site_rule("allow", "example.net", "/en/"),
    site_rule("block", "example.com", "/de/"),
    site_rule("allow", "org", "/fr/"),
)


def host_rule(name: str, word: str) -> Rule:
    """Rule that blocks hosts with ``word`` between dots and hyphens."""
    return Rule(name, "block", rf"^(?:[^/]*[.-])?{word}(?:[.:/-]|$)", (word,))


#: Words in host names that hardly any site with texts worth reading has, by kind of site.
HOST_WORDS = {
    "betting": """bet bets bet365 betting bettingtips bookie bookies bookmaker bookmakers sportsbook sportsbooks freebet freebets
        gamble gambling casinos onlinecasino casinoonline casinobonus poker pokeronline slot slots slotmachine freeslots roulette
        blackjack baccarat jackpot jackpots bingo lotto lottery togel wetten sportwetten spielautomaten apuestas tragaperras""",
    "advertising": """ads adserver adservers adserve adserving adservice adservices adsystem adnetwork adnetworks adexchange adclick
        adclicks adsense adwords adtech advert adverts advertise advertiser advertisers advertising banner banners bannerads popads
        popunder popunders popup popups doubleclick affiliate affiliates clickbank werbung publicidad publicite""",
    "tracking": """tracking track trk trck adtrack adtracker adtracking clicktrack clicktracker clicktracking clickstream telemetry
        analytics webstats hitcounter retargeting remarketing""",
    "adult": """adults porn porno porns pornos pornhub xxx sex sexcam sexcams sexchat sexshop livesex camgirl camgirls hentai milf nude
        nudes erotic erotica erotik fetish escort escorts hookup hookups""",
    "medicine shop": """pill viagra cialis levitra kamagra sildenafil tadalafil tramadol xanax valium phentermine ambien steroids
        onlinepharmacy cheapmeds rxmeds""",
    "link farm": """spammer spammers linkfarm linkfarms linkexchange backlink backlinks buylinks freelinks doorway""",
    "quick money": """payday paydayloan paydayloans quickcash fastcash easymoney getrich getrichquick forexsignals binaryoptions replica
        replicas replicawatches giveaway giveaways sweepstakes""",
    "stolen software": """warez keygen keygens cracks cracked crackz serialz nulled torrent torrents""",
}

#: Signs of link farms, unwanted shops, betting, advertising and tracking in a host name.
SPAM_RULES = (
    host_rule("spam host", "spam"),
    host_rule("pill shop", "pills"),
    host_rule("casino host", "casino"),
    host_rule("adult host", "adult"),
    *(host_rule(f"{kind}: {word}", word) for kind, words in HOST_WORDS.items() for word in words.split()),
)


def _rule_table(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    rows = [
        F.struct(
            F.lit(r.name).alias("rule"),
            F.lit(r.verdict).alias("verdict"),
            F.lit(r.pattern).alias("pattern"),
            F.array(*[F.lit(w) for w in r.words or ("",)]).alias("words"),
            F.lit(r.rank).alias("rank"),
        )
        for r in rules
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], otherwise: str = "allow", url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    The host is in lower case.  An address that is null or has no ``://`` has
    an empty host and path.  Rows that no rule fits get ``otherwise`` and a
    null rule.  Each distinct address is judged once, so repeated addresses
    cost one join row each.  Columns of those four names are replaced.
    """
    spark = pages.sparkSession
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    urls = (
        pages.where(F.col(url).isNotNull())
        .select(F.col(url).alias("url"))
        .distinct()
        .withColumn("_rest", rest)
        .withColumn("_host", F.regexp_extract("_rest", r"^[^/?#]*", 0))
        .withColumn("host", F.translate("_host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
        .withColumn("path", F.regexp_extract(F.expr("substring(_rest, length(_host) + 1)"), r"^[^?#]*", 0))
        .select("url", "host", "path", F.concat("host", "path").alias("target"))
    )
    words = urls.select(
        "url", "target", F.explode(F.array_distinct(F.concat(F.split("target", BETWEEN_WORDS), F.array(F.lit(""))))).alias("word")
    )
    filed = _rule_table(spark, rules).withColumn("word", F.explode("words")).drop("words")
    seen = words.join(filed.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.count(F.lit(1)).alias("urls"))
    index = (
        filed.join(seen, "word", "left")
        .groupBy("rule", "verdict", "pattern", "rank")
        .agg(F.min(F.struct(F.coalesce("urls", F.lit(0)), "word")).alias("rarest"))
        .select("rule", "verdict", "pattern", "rank", "rarest.word")
    )
    fitting = words.join(index, "word").where(F.expr("target rlike pattern"))
    best = fitting.groupBy("url").agg(F.max(F.struct("rank", F.length("rule"), "rule", "verdict")).alias("best"))
    judged = urls.join(best, "url", "left").select(
        F.col("url").alias("_url"), "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )
    kept = pages.drop("host", "path", "rule", "verdict")
    return (
        kept.join(judged, kept[url] == judged["_url"], "left")
        .drop(judged["_url"])
        .withColumns({"host": F.coalesce("host", F.lit("")), "path": F.coalesce("path", F.lit("")), "verdict": F.coalesce("verdict", F.lit(otherwise))})
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's address by the site rules, then by the signs of spam."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, SITE_RULES + SPAM_RULES).select(
        "page_id", "host", "path", F.when(F.col("rule").isin([r.name for r in SITE_RULES]), F.col("rule")).alias("rule"), "verdict"
    )
