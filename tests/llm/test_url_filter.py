import re

import pytest

from mercato.llm.url_filter import fit_url_model, judge_urls, most_common

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
URLS = [
    "http://Example.NET/en/a?x#y",
    "https://sub.example.net/en",
    "https://example.net",
    "http://example.net/",
    "ftp://badexample.com/de/1",
    "http://www.example.com/de/1",
    "http://www.example.com/De/1",
    "http://a.org/fr/?q=http://example.net/en/",
    "http://org/fr/x",
    "http://a.org?x=/fr/",
    "http://a.org#/fr/",
    "no scheme/en/",
    "://",
    "",
    None,
    "x\ny://a.net/p\nq",
    "http://" + "a" * 5_000 + ".example.org/" + "b/" * 2_000,
    "http://École.example.org/été",
]


def parts(url):
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), re.match(r"[^?#]*", rest[len(host) :])[0]


def rule_of(host, path):
    fits = []
    for rule in RULES:
        site, _, start = rule.partition("/")
        if (host == site or host.endswith("." + site)) and path.startswith("/" + start):
            fits.append(rule)
    return max(fits, key=len, default=None)


def pages(spark, urls):
    return spark.createDataFrame([(k, u, "h", "r") for k, u in enumerate(urls)], "page_id long, url string, host string, rule string")


def test_hosts_paths_and_rules(spark):
    table = pages(spark, URLS)
    got = judge_urls(table, RULES, fit_url_model(table)).orderBy("page_id").collect()
    for r, url in zip(got, URLS, strict=True):
        assert (r.host, r.path) == parts(url), url
        assert r.rule == rule_of(r.host, r.path), url
        assert r.verdict == (RULES[r.rule] if r.rule else "block" if r.block_score >= 0.5 else "allow")


def test_empty_table(spark):
    table = pages(spark, [])
    assert judge_urls(table, RULES, fit_url_model(table)).count() == 0


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(pages(spark, ["http://gardennews.example.org/en/casino"]))


def test_names_written_together_are_split(model):
    assert model.split("onlinecasinobonus") == ["online", "casino", "bonus"]
    assert model.split("citylibrary") == ["city", "library"]
    assert "".join(model.split("zzqcasinoxxy")) == "zzqcasinoxxy"


def test_unseen_urls(model):
    """URLs made up for the test; none is in the training table."""
    unwanted = ["http://casinowin.example.com/en/2", "https://cheappills.example.org/buy", "http://spamlinks.example.com/free", "https://adultcams.example.org/"]
    wanted = ["https://citylibrary.example.com/en/5", "http://sciencejournal.example.org/docs", "https://musicschool.example.org/de/3", "http://weather.example.com/"]
    scores = [[model.blocked(model.tokens(*parts(u))) for u in urls] for urls in (unwanted, wanted)]
    assert min(scores[0]) > 0.5 > max(scores[1])


def test_words_of_page_texts_stay_whole(spark):
    """Made-up pages; the words hold others that speak for blocking."""
    html = "<style>.x{}</style><p>The nomads <b>met</b> pokerface&nbsp;and the nomads <script>var scripted</script></p>"
    table = spark.createDataFrame([(1, "http://nomads.example.org/en/5", html), (2, "http://a.example.org/", None)], "page_id long, url string, html string")
    model = fit_url_model(table)
    assert [model.split(w) for w in ("nomads", "pokerface", "onlinecasinobonus")] == [["nomads"], ["pokerface"], ["online", "casino", "bonus"]]
    assert not {"scripted", "style", "nbsp"} & set(model.words)
    assert [r.verdict for r in judge_urls(table, {}, model).collect()] == ["allow", "allow"]


def test_neutral_parts_do_not_matter(model):
    """URLs made up for the test."""
    for site in ("spam-farm.example", "cheap-pills.example", "city-library.example"):
        scores = {model.blocked(model.tokens(f"{start}{site}.com", path)) for start in ("", "www.", "m.", "blog.") for path in ("/", "/en/5", "/de/7.html")}
        assert len(scores) == 1 and (scores.pop() > 0.5) == ("library" not in site)


def test_the_most_common_words_are_kept(spark):
    words = spark.createDataFrame([(f"w{k}", 3 if k < 5 else 2 if k < 1005 else 1) for k in range(3000)], "word string, count long")
    kept = [r["count"] for r in most_common(words, 505).collect()]
    assert kept.count(3) == 5 and kept.count(2) == pytest.approx(500, abs=80) and kept.count(1) == 0
    assert most_common(words, 3000).count() == 3000


def test_larger_bounds_change_no_verdict(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    usual, wide = (
        {r.page_id: r.verdict for r in judge_urls(table, RULES, fit_url_model(table, **bounds)).collect()}
        for bounds in ({}, {"vocabulary": 5_000_000, "longest": 200})
    )
    assert usual == wide and set(usual.values()) == {"allow", "block"}
