"""Which web pages to keep, judged by their URLs alone.

Rules on hosts and paths come first; the longest rule that fits decides. For
all other pages a classifier reads the URL. Names that are written together
are split into words by the most probable sequence under a unigram model, and
a multinomial naive Bayes model scores the words of host and path. What speaks
for or against a page is learnt from a small table of labelled URLs. Which words
there are, and how common each is, comes from the text of all pages. Names in
URLs are not counted: each would become a word of its own and never be split.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.tables import written

# URLs made up for training. Hyphens show where words end.
LABELLED = """
block http://casino-bonus.example.com/en/12
block https://www.online-casino.example.net/win/now
block https://free-spins-casino.example.org/play
block http://poker-win-money.example.com/en/3.html
block https://best-bets-today.example.net/de/77
block https://sports-bets.example.org/odds/free
block http://m.lucky-slots.example.com/jackpot
block https://cheap-meds.example.net/pills/buy
block http://discount-pills-pharmacy.example.org/en/5
block https://blog.diet-pills.example.com/fr/19
block https://cheap-replica-watches.example.net/sale
block http://adult-video.example.org/en/8
block https://www.adult-cams-live.example.com/free
block https://hot-xxx-adult.example.net/es/2
block http://spam-links.example.org/en/41.html
block https://seo-link-farm.example.com/buy/links
block https://content-farm-spam.example.net/de/6
block http://ads-network.example.org/click
block https://popup-ads.example.com/track/9
block https://www.ads-click-track.example.net/en/10
block https://m.pixel-track.example.org/en/ads
block https://comment-spam-bot.example.org/post
block http://bulk-spam-mail.example.com/en/7
block https://spam-shop-deals.example.net/fr/31
block https://adult-dating-tonight.example.org/de/4
block http://adult-stories-x.example.com/en/18
block https://free-casino-chips.example.net/en/90
block http://payday-loans-fast.example.org/cash
block https://get-rich-crypto.example.com/free/money
block http://win-free-prizes.example.net/en/claim
block https://cracked-software-free.example.org/download
allow https://www.city-library.example.com/en/12
allow http://blog.garden-club.example.net/fr/roses
allow https://history-museum.example.org/de/77
allow https://www.open-science-journal.example.com/en/5
allow https://m.daily-news.example.net/en/3.html
allow http://the-green-kitchen.example.org/recipes/soup
allow https://university-press.example.com/books/9
allow https://www.health-service.example.net/en/advice
allow https://mountain-weather.example.org/es/2
allow http://blog.travel-notes.example.com/en/41.html
allow https://school-project.example.net/en/maths
allow https://www.music-school.example.org/fr/19
allow https://software-foundation.example.com/docs/10
allow http://local-history.example.net/en/8
allow https://m.football-club.example.org/results
allow https://public-data.example.com/de/6
allow https://film-review.example.net/en/free
allow http://farm-and-garden.example.org/en/14
allow https://www.video-archive.example.com/live
allow https://book-market.example.net/buy/novel
allow https://blog.money-advice.example.org/en/tax
allow https://the-river-path.example.com/track/map
allow https://art-online.example.net/es/gallery
allow http://www.bird-watch.example.org/today
allow https://language-notes.example.com/en/verbs
allow https://sewing-threads.example.org/en/beads
allow http://roads-and-bridges.example.net/de/loads
allow https://freedom-of-press.example.com/fr/leads
allow https://www.better-alphabet.example.org/en/4
allow http://winter-windows.example.com/es/wings
allow https://hotel-photo.example.net/en/shots
allow https://popular-crafts.example.org/farmers
""".strip()

#: What each letter of an unknown word costs when a name is split, in natural logarithm; the word itself costs as much as one seen once.
UNKNOWN_LETTER = -3.0
#: About so many of the most common words are known unless asked otherwise, a few megabytes.
VOCABULARY = 200_000
LONGEST_WORD = 40
#: Parts of URLs that say nothing about a page, as do words of one or two letters such as language codes.
NEUTRAL = frozenset({"www", "blog", "html", "example"})
#: Share of pages expected to be unwanted when nothing in the URL tells.
EXPECTED_BLOCKED = 0.2

_MARKUP = r"(?is)<(script|style)\b.*?(?:</\1\s*+>|\z)|<[^<>]*+>|&#?\w{1,10};"
_URL = r"^(?s:.*?)://([^/?#]*)([^?#]*)"


class UrlModel(NamedTuple):
    """Log-probabilities of words and of any unknown one, and what each word adds to the odds of blocking."""

    words: dict[str, float]
    unknown: float
    odds: dict[str, float]
    longest: int = LONGEST_WORD

    def split(self, name: str) -> list[str]:
        """The most probable words of a name written together; what holds no known word comes out as it is."""
        best, came = [0.0], [(0, False)]
        for end in range(1, len(name) + 1):
            tried = []
            for at in range(max(0, end - self.longest), end):
                word = self.words.get(name[at:end])
                tried.append((best[at] + (self.unknown + UNKNOWN_LETTER * (end - at) if word is None else word), at, word is not None))
            score, *origin = max(tried)
            best.append(score)
            came.append(tuple(origin))
        parts: list[tuple[str, bool]] = []
        end = len(name)
        while end:
            begin, known = came[end]
            if parts and not known and not parts[-1][1]:
                parts[-1] = (name[begin:end] + parts[-1][0], False)
            else:
                parts.append((name[begin:end], known))
            end = begin
        return [p for p, _ in reversed(parts)]

    def tokens(self, host: str, path: str) -> list[str]:
        """Words of host and path without the host's last part."""
        names = re.findall(r"[^\W\d_]+", host.rpartition(".")[0] + " " + path.lower())
        return [w for n in names for w in self.split(n)]

    def blocked(self, tokens: list[str]) -> float:
        """Probability that a page with these words is unwanted."""
        odds = math.log(EXPECTED_BLOCKED / (1 - EXPECTED_BLOCKED)) + sum(self.odds.get(t, 0.0) for t in tokens)
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, odds))))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first :// up to a slash, question mark or hash, A-Z in lower case, and the path after it."""
    host = F.coalesce(F.regexp_extract(url, _URL, 1), F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def text_words(pages: DataFrame, longest: int = LONGEST_WORD) -> DataFrame:
    """How often each word of 2 to ``longest`` letters stands in the text of all pages: word and count."""
    text = F.lower(F.regexp_replace("html", _MARKUP, " "))
    words = pages.select(F.explode(F.split(text, r"[^\p{L}]+")).alias("word"))
    return words.where(F.length("word").between(2, longest)).groupBy("word").count()


def most_common(words: DataFrame, most: int) -> DataFrame:
    """About the ``most`` most common of counted words; a hash decides among equally common ones.

    Only how many words share each count goes to the driver, so no task or
    driver has to sort them all.
    """
    left = most
    for level in sorted(words.groupBy("count").agg(F.count("*").alias("n")).collect(), reverse=True):
        if level.n > left:
            steps = 1 << 30
            chosen = F.pmod(F.xxhash64("word"), F.lit(steps)) < steps * left // level.n
            return words.where((F.col("count") > level[0]) | ((F.col("count") == level[0]) & chosen))
        left -= level.n
    return words


def fit_url_model(
    pages: DataFrame, labelled: str = LABELLED, vocabulary: int = VOCABULARY, longest: int = LONGEST_WORD
) -> UrlModel:
    """Learn from labelled URLs, one a line after block or allow, and from the text of every page in ``html``.

    Without that column only the words of the labelled URLs are known. The
    model goes to every task, so it is bounded: it knows about the
    ``vocabulary`` most common words of at most ``longest`` letters. Rarer and
    longer ones are split like names that nobody has seen, which can change a
    verdict if a part of such a word is a telling one.
    """
    found = {"block": Counter(), "allow": Counter()}
    for line in labelled.split("\n"):
        verdict, url = line.split(" ", 1)
        host, path = re.match(r".*?://([^/]*)(.*)", url).groups()
        found[verdict].update(re.findall(r"[^\W\d_]+", host.rpartition(".")[0] + " " + path))
    known = found["block"] + found["allow"]
    telling = [w for w in known if len(w) > 2 and w not in NEUTRAL]
    totals = {v: sum(c[w] + 1 for w in telling) for v, c in found.items()}
    odds = {w: math.log((found["block"][w] + 1) / totals["block"]) - math.log((found["allow"][w] + 1) / totals["allow"]) for w in telling}
    if "html" in pages.columns:
        for row in most_common(written(text_words(pages, longest), "page-words"), vocabulary).collect():
            known[row.word] += row["count"]
    total = sum(known.values())
    return UrlModel({w: math.log(c / total) for w, c in known.items() if len(w) > 1}, -math.log(total), odds, longest)


def judge_urls(pages: DataFrame, rules: Mapping[str, str], model: UrlModel) -> DataFrame:
    """One row per page with a verdict on its URL.

    ``pages`` needs page_id and url; other columns are ignored and repeated
    rows are judged one by one. ``rules`` maps a host with the start of a path,
    such as ``example.org/news/``, to block or allow; it holds for the host and
    its subdomains. The longest rule that fits wins, the first of equally long
    ones. A URL that is null or lacks :// has an empty host and path, which no
    rule fits. Columns: page_id, host, path, rule (null where the classifier
    decides), verdict, words and block_score.
    """

    def score(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        words = [model.tokens(h, p) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
        rows = [{"words": w, "block_score": model.blocked(w)} for w in words]
        return pa.array(rows, pa.struct([("words", pa.list_(pa.string())), ("block_score", pa.float64())]))

    rule = F.lit(None).cast("string")
    for name in reversed(sorted(rules, key=len, reverse=True)):
        site, slash, start = name.partition("/")
        fits = ((F.col("host") == site) | F.col("host").endswith("." + site)) & F.col("path").startswith(slash + start)
        rule = F.when(fits, F.lit(name)).otherwise(rule)
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    read_all = F.arrow_udf(score, "words array<string>, block_score double")
    judged = parts.select("*", rule.alias("rule"), read_all("host", "path").alias("read"))
    verdict = F.when(F.col("read.block_score") >= 0.5, "block").otherwise("allow")
    for name, decision in rules.items():
        verdict = F.when(F.col("rule") == name, F.lit(decision)).otherwise(verdict)
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "read.words", "read.block_score")
